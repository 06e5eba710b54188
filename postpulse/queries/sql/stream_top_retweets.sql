-- uses: deliveries, top_retweets
SELECT *
FROM top_retweets
WHERE window_end <= (SELECT max(created_at) + INTERVAL 1 MINUTE FROM deliveries)
