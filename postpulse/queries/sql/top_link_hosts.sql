-- uses: deliveries
WITH links AS (
    SELECT date_trunc('hour', created_at) AS hour_start,
           unnest(regexp_extract_all(
               text,
               '(^|[^\pL\p{Nd}_])(https?|ftp|file)://([-\w+&@#/%?=~|!:,.;]*[-\w+&@#/%=~|])',
               3)) AS target
    FROM deliveries
), counts AS (
    SELECT hour_start, lower(regexp_split_to_array(target, '[/:?#]')[1]) AS host, count(*) AS n
    FROM links
    WHERE host <> ''
    GROUP BY ALL
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, host)::INTEGER AS rank,
       host, n, n / sum(n) OVER (PARTITION BY hour_start) AS share
FROM counts
QUALIFY rank <= 25
