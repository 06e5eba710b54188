-- uses: score_lines_load, address_state_codes
WITH chosen AS (
    SELECT lat, lon, reply_id
    FROM geocoder_replies
    WHERE address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY asked_at DESC, reply_id DESC) = 1
)
SELECT state_code, count(*) AS n_points, if(abs(avg(score)) <= 1e-9, 0, avg(score)) AS mean_score
FROM score_lines_load JOIN chosen USING (lat, lon) JOIN address_state_codes USING (reply_id)
WHERE status = 'ok'
GROUP BY state_code
