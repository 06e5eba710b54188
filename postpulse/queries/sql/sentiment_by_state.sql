-- uses: state_posts
SELECT state_code, count(score) AS n_posts, count(*) FILTER (score > 0) AS n_positive,
       count(*) FILTER (score < 0) AS n_negative,
       if(abs(avg(score)) <= 1e-9, 0, avg(score)) AS mean_score,
       if(stddev_samp(score) <= 1e-9, 0, stddev_samp(score)) AS stddev,
       1.96 * stddev / sqrt(n_posts) AS margin
FROM (SELECT DISTINCT state_code FROM state_codes) LEFT JOIN state_posts USING (state_code)
GROUP BY state_code
