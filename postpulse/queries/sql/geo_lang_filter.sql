-- uses: deliveries
SELECT post_id, created_at, text, lat, lon FROM deliveries WHERE is_mappable
