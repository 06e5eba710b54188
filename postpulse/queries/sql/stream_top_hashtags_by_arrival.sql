-- uses: deliveries, top_hashtags_by_arrival
SELECT *
FROM top_hashtags_by_arrival
WHERE window_end <= (SELECT max(received_at) - INTERVAL 1 MINUTE FROM deliveries)
