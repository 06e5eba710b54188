-- uses: tag_uses
WITH counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, created_at) AS period_start, tag, count(*) AS n
    FROM tag_uses
    GROUP BY ALL
), compared AS (
    SELECT now.*, coalesce(sum(past.n), 0) / 12 AS baseline
    FROM counts now
    LEFT JOIN counts past ON past.tag = now.tag AND past.period_start < now.period_start
        AND past.period_start >= now.period_start - INTERVAL 60 MINUTE
    GROUP BY ALL
)
SELECT *, (n - baseline) / sqrt(baseline + 1) AS strength
FROM compared
WHERE n >= 5 AND n >= 4 * baseline
