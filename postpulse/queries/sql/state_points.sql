-- The scored points that lie in a state.
-- uses: score_lines_load, spot_regions
SELECT line_id, score, lat, lon, state_code
FROM score_lines_load JOIN spot_regions USING (lat, lon)
WHERE state_code IS NOT NULL
