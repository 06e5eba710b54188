-- uses: state_posts
WITH votes AS (
    SELECT state_code, count(*) AS n, avg(score) AS vote
    FROM state_posts
    WHERE is_first
    GROUP BY state_code, user_id
)
SELECT state_code, count(*) AS n_users, sum(n)::BIGINT AS n_posts,
       if(abs(avg(vote)) <= 1e-9, 0, avg(vote)) AS mean_vote,
       if(abs(median(vote)) <= 1e-9, 0, median(vote)) AS median_vote,
       max(n) / sum(n) AS top_user_share
FROM votes
GROUP BY state_code
