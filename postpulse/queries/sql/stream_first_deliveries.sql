-- uses: deliveries
SELECT post_id, created_at, received_at, user_id, text, lang, lat, lon, retweet_count
FROM deliveries
WHERE is_first
