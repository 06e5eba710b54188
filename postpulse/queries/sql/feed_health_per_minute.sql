-- uses: deliveries
WITH arrivals AS (
    SELECT date_trunc('minute', received_at) AS minute_start, is_first,
           (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS delay
    FROM deliveries
), minutes AS (
    SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE))
               AS minute_start
    FROM arrivals
)
SELECT minute_start, count(delay) AS n_rows, count(*) FILTER (NOT is_first) AS n_repeats,
       count(*) FILTER (delay > 600) AS n_late, max(delay) AS max_delay_seconds
FROM minutes LEFT JOIN arrivals USING (minute_start)
GROUP BY minute_start
