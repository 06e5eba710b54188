-- uses: score_lines_load
SELECT zoom, floor(lon / size)::INTEGER AS cell_x, floor(lat / size)::INTEGER AS cell_y,
       count(*) AS n_points, if(abs(avg(score)) <= 1e-9, 0, avg(score)) AS mean_score,
       min(score) AS min_score, max(score) AS max_score
FROM (
    SELECT *, unnest([0, 1, 2, 3]) AS zoom, unnest([4, 1, 0.25, 0.0625]::DOUBLE[]) AS size
    FROM score_lines_load
)
GROUP BY 1, 2, 3
