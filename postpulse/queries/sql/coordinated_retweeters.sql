WITH acts AS (
    SELECT user_id, original_post_id, epoch_us(min(created_at)) AS micros,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM posts
    WHERE original_post_id IS NOT NULL
    GROUP BY user_id, original_post_id
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_together,
       avg(abs(a.micros - b.micros)) / 1e6 AS mean_gap_seconds, a.n AS n_a, b.n AS n_b
FROM acts a JOIN acts b USING (original_post_id)
WHERE a.user_id < b.user_id AND abs(a.micros - b.micros) <= 60000000
GROUP BY ALL
HAVING n_together >= 2
