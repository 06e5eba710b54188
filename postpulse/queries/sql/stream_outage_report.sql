-- uses: deliveries, report_frames, arrival_report_entries
WITH lines AS (
    SELECT window_end, place, line FROM report_frames WHERE clock = 'running on'
    UNION ALL
    SELECT * FROM arrival_report_entries
), blocks AS (
    SELECT window_end, string_agg(line, chr(10) ORDER BY place) AS block
    FROM lines
    GROUP BY window_end
    HAVING min(place) = 0
), arrivals AS (
    SELECT max(received_at) AS arrival FROM deliveries GROUP BY date_trunc('minute', received_at)
)
SELECT window_end, max(arrival) AS last_received_at,
       (date_diff('minute', max(arrival), window_end) - 1)::INTEGER AS silent_minutes,
       any_value(block) AS block
FROM blocks JOIN arrivals ON arrival < window_end
GROUP BY window_end
HAVING silent_minutes > 0
