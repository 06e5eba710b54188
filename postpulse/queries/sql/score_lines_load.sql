WITH parsed AS (
    SELECT line_id,
           [if(regexp_full_match(field, '[ \t\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r]*'),
               try_cast(regexp_replace(field, '[ \t\r]', '', 'g') AS DOUBLE), NULL)
            FOR field IN string_split(line, ',')] AS f
    FROM score_lines
)
SELECT line_id, f[1] AS score, f[2] AS lat, f[3] AS lon
FROM parsed
WHERE isfinite(score) AND abs(lat) <= 90 AND abs(lon) <= 180
