-- uses: report_frames, arrival_report_entries
WITH lines AS (
    SELECT window_end, place, line FROM report_frames WHERE clock = 'received_at'
    UNION ALL
    SELECT * FROM arrival_report_entries
)
SELECT window_end, row_number() OVER block::INTEGER AS line_no, line
FROM lines
WINDOW block AS (PARTITION BY window_end ORDER BY place)
QUALIFY min(place) OVER block = 0
