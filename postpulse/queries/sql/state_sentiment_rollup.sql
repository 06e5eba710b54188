-- uses: state_posts
WITH by_state AS (
    SELECT unnest([state_code, 'all']) AS state_code, created_at, user_id, score FROM state_posts
)
SELECT state_code, period, count(*) AS n_posts, count(DISTINCT user_id) AS n_users,
       if(abs(avg(score)) <= 1e-9, 0, avg(score)) AS mean_score
FROM (SELECT *, unnest([strftime(created_at, '%Y-%m-%d %H:00'), 'all']) AS period FROM by_state)
GROUP BY state_code, period
