-- uses: score_lines_load, spot_regions, shape_edges, coded_shapes
WITH adrift AS (
    SELECT * FROM score_lines_load ANTI JOIN spot_regions USING (lat, lon)
), measured AS (
    SELECT line_id, region_id, state_code, x2 - x1 AS dx, y2 - y1 AS dy,
           least(1, greatest(0, ((lon - x1) * dx + (lat - y1) * dy)
                                / nullif(dx * dx + dy * dy, 0))) AS t,
           sqrt((x1 + t * dx - lon) ** 2 + (y1 + t * dy - lat) ** 2) AS distance
    FROM adrift
    JOIN shape_edges ON lat BETWEEN y1 - 1 AND y2 + 1
    JOIN coded_shapes USING (region_id)
), candidates AS (
    SELECT line_id, region_id, state_code, min(distance) AS least
    FROM measured
    WHERE state_code IS NOT NULL AND distance <= 0.5
    GROUP BY line_id, region_id, state_code
    QUALIFY least <= min(least) OVER (PARTITION BY line_id) + 1e-9
)
SELECT line_id, region_id, state_code, if(least <= 1e-9, 0, least) AS distance_degrees
FROM candidates
QUALIFY region_id = min(region_id) OVER (PARTITION BY line_id)
