WITH parsed AS (
    SELECT reply_id, string_split(address, ',') AS p,
           CASE WHEN address IS NULL THEN 'timeout' WHEN len(p) <= 3 THEN 'short'
                WHEN p[-1] <> ' United States of America' THEN 'foreign' END AS problem,
           regexp_full_match(split_part(p[-2], ';', 1)[2:], '[0-9]+') AS has_postcode,
           if(problem IS NULL, if(has_postcode, p[-3], p[-2])[2:], NULL) AS state_name
    FROM geocoder_replies
)
SELECT reply_id, coalesce(problem, if(state_code IS NULL, 'unknown_state', 'ok')) AS status,
       state_name, state_code
FROM parsed LEFT JOIN state_codes USING (state_name)
