-- uses: tag_uses
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n
    FROM (SELECT DISTINCT post_id, tag FROM tag_uses WHERE is_first AND NOT is_retweet AND tag <> '')
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM held a
JOIN held b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING n_both >= 2
