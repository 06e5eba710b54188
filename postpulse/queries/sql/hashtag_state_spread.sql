-- uses: tag_uses, spot_regions
WITH arrivals AS (
    SELECT tag, state_code, min(created_at) AS first_at, count(DISTINCT post_id) AS n_posts
    FROM tag_uses JOIN spot_regions USING (lat, lon)
    WHERE state_code IS NOT NULL AND tag <> ''
    GROUP BY ALL
)
SELECT tag, state_code,
       row_number() OVER (PARTITION BY tag ORDER BY first_at, state_code)::INTEGER AS arrival_no,
       first_at,
       (epoch_us(first_at) - epoch_us(min(first_at) OVER whole)) // 1000000 AS lag_seconds, n_posts
FROM arrivals
WINDOW whole AS (PARTITION BY tag)
QUALIFY count(*) OVER whole >= 2
