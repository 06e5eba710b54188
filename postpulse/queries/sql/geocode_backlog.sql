-- uses: score_lines_load
WITH spots AS (
    SELECT min(line_id) AS first_line_id, lat, lon, count(*) AS n_points
    FROM score_lines_load
    GROUP BY lat, lon
)
SELECT spots.*, count(reply_id) AS n_timeouts
FROM spots LEFT JOIN geocoder_replies USING (lat, lon)
GROUP BY ALL
HAVING count(address) = 0
