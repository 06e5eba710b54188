-- uses: score_lines_load
WITH points AS (
    SELECT floor(lon * 2)::INTEGER AS x, floor(lat * 2)::INTEGER AS y, score,
           avg(score) OVER () AS overall, stddev_pop(score) OVER () AS spread
    FROM score_lines_load
), areas AS (
    SELECT cell_x, cell_y, count(*) AS n_points, avg(score) AS mean,
           coalesce((mean - min(overall)) * sqrt(n_points) / nullif(min(spread), 0), 0) AS deviation
    FROM (SELECT DISTINCT x AS cell_x, y AS cell_y FROM points)
    JOIN points ON x BETWEEN cell_x - 1 AND cell_x + 1 AND abs(y - cell_y) <= 1
    GROUP BY cell_x, cell_y
)
SELECT cell_x, cell_y, n_points, if(abs(mean) <= 1e-9, 0, mean) AS mean_score,
       if(abs(deviation) <= 1e-9, 0, deviation) AS z,
       CASE WHEN z > 1.96 THEN 'hot' WHEN z < -1.96 THEN 'cold' ELSE 'plain' END AS kind
FROM areas
