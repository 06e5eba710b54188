-- uses: tag_uses
SELECT tag, count(*) AS n, min(created_at) AS first_at, max(created_at) AS last_at,
       first(post_id ORDER BY created_at, post_id) AS first_post_id
FROM tag_uses
GROUP BY tag
