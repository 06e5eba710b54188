-- uses: deliveries, feed_ingest
WITH versions AS (
    SELECT *, 'posts' AS origin FROM deliveries
    UNION ALL BY NAME
    SELECT feed_ingest.*, make_timestamp(epoch_us(received_at)) AS received_at, 'feed_lines' AS origin
    FROM feed_ingest JOIN feed_lines USING (line_id)
    WHERE kind = 'post'
)
SELECT post_id, created_at, received_at, user_id, text, lang, lat, lon, retweet_count, origin
FROM versions
WHERE post_id NOT IN (SELECT post_id FROM feed_ingest WHERE kind = 'delete')
QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY received_at DESC, line_id DESC NULLS LAST) = 1
