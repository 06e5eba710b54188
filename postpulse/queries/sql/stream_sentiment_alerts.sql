-- uses: state_posts
WITH hours AS (
    SELECT state_code, date_trunc('hour', created_at) AS hour_start, count(*) AS n_posts,
           if(abs(avg(score)) <= 1e-9, 0, avg(score)) AS mean_score
    FROM state_posts
    GROUP BY 1, 2
)
SELECT now.*,
       if(abs(now.mean_score - past.mean_score) <= 1e-9, 0,
          now.mean_score - past.mean_score) AS swing,
       coalesce(now.n_posts >= 5 AND past.n_posts >= 5 AND round(abs(swing), 9) > 3, false) AS alert
FROM hours now
LEFT JOIN hours past
    ON past.state_code = now.state_code AND past.hour_start = now.hour_start - INTERVAL 1 HOUR
