-- uses: deliveries
SELECT original_post_id, milestone, received_at AS reached_at, post_id, retweet_count
FROM (SELECT *, unnest([100, 1000, 10000, 100000]) AS milestone FROM deliveries)
WHERE original_post_id IS NOT NULL AND retweet_count >= milestone
QUALIFY row_number() OVER (
    PARTITION BY original_post_id, milestone ORDER BY received_at, post_id) = 1
