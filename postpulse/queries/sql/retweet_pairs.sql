-- uses: deliveries
SELECT post_id, created_at, retweet_count, replace(text, chr(10), ' ') AS text
FROM deliveries
WHERE retweet_count IS NOT NULL AND text IS NOT NULL
