-- The scored deliveries that reach the state map.
-- uses: scored_posts, spot_regions
SELECT scored_posts.*, state_code
FROM scored_posts JOIN spot_regions USING (lat, lon)
WHERE is_mappable AND state_code IS NOT NULL
