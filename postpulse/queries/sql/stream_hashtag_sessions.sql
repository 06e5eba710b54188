-- uses: tag_uses
WITH marked AS (
    SELECT tag, created_at,
           created_at > lag(created_at, 1, created_at) OVER (PARTITION BY tag ORDER BY created_at)
               + INTERVAL 5 MINUTE AS is_start
    FROM tag_uses
), numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY tag ORDER BY created_at) AS session FROM marked
)
SELECT tag, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS n
FROM numbered
GROUP BY tag, session
