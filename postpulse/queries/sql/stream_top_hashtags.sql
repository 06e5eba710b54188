-- uses: deliveries, tag_uses
WITH counts AS (
    SELECT date_trunc('minute', created_at) + to_minutes(step) AS window_end, tag, count(*) AS n
    FROM (SELECT *, unnest(range(1, 6)) AS step FROM tag_uses)
    WHERE received_at <= created_at + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag)::INTEGER AS rank, tag, n
FROM counts
WHERE window_end <= (SELECT max(received_at) - INTERVAL 10 MINUTE FROM deliveries)
QUALIFY rank <= 25
