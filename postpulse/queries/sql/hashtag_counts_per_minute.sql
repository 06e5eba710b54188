-- uses: tag_uses
SELECT date_trunc('minute', created_at) AS minute_start, tag, count(*) AS n
FROM tag_uses
GROUP BY ALL
