-- uses: deliveries
WITH periods AS (
    SELECT original_post_id, time_bucket(INTERVAL 5 MINUTE, created_at) AS period_start,
           max(retweet_count) AS retweet_count, count(DISTINCT post_id) AS n_seen
    FROM deliveries
    WHERE original_post_id IS NOT NULL AND retweet_count IS NOT NULL
    GROUP BY ALL
)
SELECT *, retweet_count::BIGINT - lag(retweet_count) OVER history AS gain,
       gain / date_diff('minute', lag(period_start) OVER history, period_start) AS gain_per_minute
FROM periods
WINDOW history AS (PARTITION BY original_post_id ORDER BY period_start)
