-- The outline of every location that occurs in any table and lies in one.
-- uses: score_lines_load, shape_edges, coded_shapes
WITH spots AS (
    SELECT lat, lon FROM score_lines_load
    UNION SELECT lat, lon FROM geocoder_replies
    UNION SELECT geo.latitude, geo.longitude FROM posts
), inside AS (
    SELECT lat, lon, region_id
    FROM spots JOIN shape_edges ON y1 <= lat AND lat < y2
    GROUP BY lat, lon, region_id
    HAVING count_if(lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
)
SELECT *
FROM (SELECT lat, lon, min(region_id) AS region_id FROM inside GROUP BY ALL)
JOIN coded_shapes USING (region_id)
