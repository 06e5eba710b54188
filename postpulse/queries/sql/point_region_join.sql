-- uses: score_lines_load, spot_regions
SELECT line_id, region_id, state_name, country
FROM score_lines_load LEFT JOIN spot_regions USING (lat, lon)
