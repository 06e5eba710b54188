-- uses: address_state_codes, spot_regions
WITH counts AS (
    SELECT coalesce(a.state_code, 'none') AS address_code,
           coalesce(s.state_code, 'none') AS shape_code, count(*) AS n_replies
    FROM geocoder_replies
    JOIN address_state_codes a USING (reply_id)
    LEFT JOIN spot_regions s USING (lat, lon)
    WHERE address IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_replies / sum(n_replies) OVER (PARTITION BY address_code) AS share FROM counts
