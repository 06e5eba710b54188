-- uses: tag_uses
SELECT hour_start, lang,
       row_number() OVER (PARTITION BY hour_start, lang ORDER BY n_users DESC, tag)::INTEGER AS rank,
       tag, n_users, n
FROM (
    SELECT date_trunc('hour', created_at) AS hour_start, coalesce(lang, 'und') AS lang, tag,
           count(DISTINCT user_id) AS n_users, count(*) AS n
    FROM tag_uses
    GROUP BY 1, 2, 3
)
QUALIFY rank <= 25
