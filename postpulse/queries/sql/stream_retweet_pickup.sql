-- uses: deliveries
WITH kept AS (SELECT * FROM deliveries WHERE is_first)
SELECT o.post_id, o.created_at, count(r.post_id) AS n_retweets,
       count(DISTINCT r.user_id) AS n_users,
       (epoch_us(min(r.created_at)) - epoch_us(o.created_at)) // 1000000 AS first_delay_seconds,
       max(r.retweet_count) AS peak_count
FROM kept o
LEFT JOIN kept r ON r.original_post_id = o.post_id
    AND r.created_at BETWEEN o.created_at AND o.created_at + INTERVAL 60 MINUTE
WHERE o.original_post_id IS NULL
GROUP BY o.post_id, o.created_at
