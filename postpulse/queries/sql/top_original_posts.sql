-- uses: deliveries
WITH originals AS (
    SELECT date_trunc('minute', created_at) + to_minutes(step) AS window_end, original_post_id,
           max(retweet_count) AS retweet_count, count(DISTINCT post_id) AS n_seen
    FROM (SELECT *, unnest(range(1, 6)) AS step FROM deliveries)
    WHERE original_post_id IS NOT NULL AND retweet_count IS NOT NULL
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (
           PARTITION BY window_end ORDER BY retweet_count DESC, original_post_id)::INTEGER AS rank,
       original_post_id, retweet_count, n_seen
FROM originals
QUALIFY rank <= 3
