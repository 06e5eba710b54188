-- uses: deliveries
WITH mentions AS (
    SELECT date_trunc('hour', created_at) AS hour_start, user_id,
           lower(unnest(regexp_extract_all(text, '@(\w+)', 1))) AS handle
    FROM deliveries
), counts AS (
    SELECT hour_start, handle, count(*) AS n, count(DISTINCT user_id) AS n_users
    FROM mentions
    GROUP BY ALL
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, handle)::INTEGER AS rank,
       handle, n, n_users
FROM counts
QUALIFY rank <= 25
