-- uses: deliveries, feed_ingest
WITH fed AS (
    SELECT feed_ingest.*, epoch_us(received_at) AS arrival
    FROM feed_ingest JOIN feed_lines USING (line_id)
    WHERE kind = 'post'
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrival, line_id) = 1
), compared AS (
    SELECT coalesce(a.post_id, b.post_id) AS post_id,
           CASE WHEN b.post_id IS NULL THEN 'only_posts'
                WHEN a.post_id IS NULL THEN 'only_feed' END AS one_sided,
           [name FOR name IN [
               if(a.created_at IS DISTINCT FROM b.created_at, 'created_at', NULL),
               if(a.user_id IS DISTINCT FROM b.user_id, 'user_id', NULL),
               if(a.text IS DISTINCT FROM b.text, 'text', NULL),
               if(a.lang IS DISTINCT FROM b.lang, 'lang', NULL),
               if(a.lat IS DISTINCT FROM b.lat, 'lat', NULL),
               if(a.lon IS DISTINCT FROM b.lon, 'lon', NULL),
               if(a.retweet_count IS DISTINCT FROM b.retweet_count, 'retweet_count', NULL)]
            IF name IS NOT NULL AND a.post_id IS NOT NULL AND b.post_id IS NOT NULL] AS differing,
           (arrival - epoch_us(a.received_at)) / 1e6 AS lag_seconds
    FROM (SELECT * FROM deliveries WHERE is_first) a FULL JOIN fed b ON a.post_id = b.post_id
)
SELECT post_id, coalesce(one_sided, if(len(differing) > 0, 'different', 'same')) AS status,
       differing, lag_seconds
FROM compared
