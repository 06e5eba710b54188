-- uses: deliveries, spot_regions
WITH counts AS (
    SELECT date_trunc('hour', created_at) AS hour_start,
           CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_location'
                WHEN isnan(lat) OR isnan(lon) THEN 'outside_box'
                WHEN NOT (lat BETWEEN 25.5 AND 49 AND lon BETWEEN -125 AND -67) THEN 'outside_box'
                WHEN lang IS DISTINCT FROM 'en' THEN 'not_english'
                WHEN text IS NULL THEN 'no_text'
                WHEN region_id IS NULL THEN 'no_shape'
                WHEN country <> 'United States of America' THEN 'foreign'
                WHEN state_code IS NULL THEN 'no_code'
                ELSE 'kept' END AS outcome,
           count(*) AS n_rows
    FROM deliveries LEFT JOIN spot_regions USING (lat, lon)
    GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY hour_start) AS share FROM counts
