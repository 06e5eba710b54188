-- uses: score_lines_load
WITH RECURSIVE points AS (
    SELECT *, [floor(lon * 16)::INTEGER, floor(lat * 16)::INTEGER] AS cell FROM score_lines_load
), dense AS (
    SELECT cell
    FROM points
    GROUP BY cell
    HAVING count(*) >= 2 AND 20000 * count(*) >= (SELECT count(*) FROM points)
), touching AS (
    SELECT a.cell, b.cell AS other
    FROM dense a
    JOIN dense b ON b.cell[1] BETWEEN a.cell[1] - 1 AND a.cell[1] + 1
        AND abs(a.cell[2] - b.cell[2]) <= 1
), reach AS (
    SELECT cell, cell AS origin FROM dense
    UNION
    SELECT other, origin FROM reach JOIN touching USING (cell)
)
SELECT area[1] AS cell_x, area[2] AS cell_y, count(DISTINCT cell) AS n_cells, count(*) AS n_points,
       avg(lat) AS center_lat, avg(lon) AS center_lon,
       if(abs(avg(score)) <= 1e-9, 0, avg(score)) AS mean_score
FROM points JOIN (SELECT cell, min(origin) AS area FROM reach GROUP BY cell) USING (cell)
GROUP BY area
