-- uses: deliveries, text_tokens
WITH own AS (
    SELECT user_id, lat, lon, [token FOR token IN tokens IF token <> ''] AS wording
    FROM deliveries JOIN text_tokens USING (text)
    WHERE is_first AND NOT is_retweet
)
SELECT user_id, count(*) AS n_posts, count(DISTINCT wording) AS n_wordings, max(uses) AS n_same,
       count(DISTINCT (lat, lon)) FILTER (lat IS NOT NULL AND lon IS NOT NULL) AS n_places
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, wording) AS uses FROM own)
GROUP BY user_id
HAVING n_same >= 5 AND 2 * n_same >= n_posts
