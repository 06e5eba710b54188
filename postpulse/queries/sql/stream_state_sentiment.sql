-- uses: state_posts
SELECT state_code, count(*) AS n_posts, if(abs(avg(score)) <= 1e-9, 0, avg(score)) AS mean_score,
       max(created_at) AS last_post_at
FROM state_posts
GROUP BY state_code
