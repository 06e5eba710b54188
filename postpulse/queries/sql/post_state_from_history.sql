-- uses: deliveries, spot_regions
WITH anchors AS (
    SELECT user_id, post_id, created_at, state_code
    FROM deliveries JOIN spot_regions USING (lat, lon)
    WHERE is_first AND state_code IS NOT NULL
    QUALIFY post_id = max(post_id) OVER (PARTITION BY user_id, created_at)
)
SELECT p.post_id, p.user_id, a.post_id AS anchor_post_id, a.state_code,
       (epoch_us(p.created_at) - epoch_us(a.created_at)) // 1000000 AS age_seconds
FROM (SELECT * FROM deliveries WHERE is_first AND (lat IS NULL OR lon IS NULL)) p
ASOF LEFT JOIN anchors a ON a.user_id = p.user_id AND p.created_at >= a.created_at
