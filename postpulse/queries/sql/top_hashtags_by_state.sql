-- uses: tag_uses, spot_regions
WITH counts AS (
    SELECT state_code, tag, count(*) AS n
    FROM tag_uses JOIN spot_regions USING (lat, lon)
    WHERE state_code IS NOT NULL
    GROUP BY ALL
)
SELECT state_code,
       row_number() OVER (PARTITION BY state_code ORDER BY n DESC, tag)::INTEGER AS rank, tag, n,
       (n / sum(n) OVER (PARTITION BY state_code))
           / (sum(n) OVER (PARTITION BY tag) / sum(n) OVER ()) AS lift
FROM counts
QUALIFY rank <= 25
