-- The hashtag leaderboard of every window of arrival time.
-- uses: tag_uses
WITH counts AS (
    SELECT date_trunc('minute', received_at) + to_minutes(step) AS window_end, tag, count(*) AS n
    FROM (SELECT *, unnest(range(1, 6)) AS step FROM tag_uses)
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag)::INTEGER AS rank, tag, n
FROM counts
QUALIFY rank <= 25
