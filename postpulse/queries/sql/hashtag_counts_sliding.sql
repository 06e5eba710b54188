-- uses: tag_uses
SELECT date_trunc('minute', created_at) + to_minutes(step) AS window_end, tag, count(*) AS n
FROM (SELECT *, unnest(range(1, 6)) AS step FROM tag_uses)
GROUP BY ALL
