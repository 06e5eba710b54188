-- Every edge of every outline, southern end first.
WITH ends AS (
    SELECT region_id, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
    FROM (SELECT region_id, unnest(rings) AS ring FROM state_shapes)
)
SELECT region_id, if(a.lat <= b.lat, a.lon, b.lon) AS x1, least(a.lat, b.lat) AS y1,
       if(a.lat <= b.lat, b.lon, a.lon) AS x2, greatest(a.lat, b.lat) AS y2
FROM ends
