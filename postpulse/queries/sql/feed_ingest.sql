WITH documents AS (
    SELECT line_id, payload, if(json_valid(payload), payload, NULL)::JSON AS j FROM feed_lines
), typed AS (
    SELECT line_id, payload,
           [if(json_type(v) LIKE '%BIGINT', try_cast(v AS BIGINT), NULL) FOR v IN json_extract(j, [
               '$.id', '$.user.id', '$.retweeted_status.retweet_count', '$.delete.status.id',
               '$.limit.track'])] AS integers,
           [if(json_type(v) = 'VARCHAR', v ->> '$', NULL)
            FOR v IN json_extract(j, ['$.created_at', '$.text', '$.lang'])] AS strings,
           [if(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(v AS DOUBLE), NULL)
            FOR v IN json_extract(j, ['$.geo.latitude', '$.geo.longitude'])] AS numbers
    FROM documents
), sorted AS (
    SELECT *, make_timestamp(epoch_us(try_strptime(strings[1][5:], '%b %d %H:%M:%S %z %Y'))) AS made,
           CASE WHEN regexp_full_match(payload, '[ \t\r\n]*') THEN 'blank'
                WHEN integers[4] IS NOT NULL THEN 'delete'
                WHEN integers[5] IS NOT NULL THEN 'limit'
                WHEN integers[1] IS NOT NULL AND integers[2] IS NOT NULL AND made IS NOT NULL
                    THEN 'post'
                ELSE 'invalid' END AS kind
    FROM typed
)
SELECT line_id, kind, integers[1] AS post_id, made AS created_at, integers[2] AS user_id,
       strings[2] AS text, strings[3] AS lang, numbers[1] AS lat, numbers[2] AS lon,
       try_cast(integers[3] AS INTEGER) AS retweet_count
FROM sorted
WHERE kind = 'post'
UNION ALL BY NAME
SELECT line_id, kind, integers[4] AS post_id FROM sorted WHERE kind <> 'post'
