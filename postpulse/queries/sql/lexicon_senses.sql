WITH fields AS (
    SELECT line_no, string_split(line, chr(9)) AS f FROM lexicon_lines WHERE line NOT LIKE '#%'
), terms AS (
    SELECT line_no, f, unnest(string_split(f[5], ' ')) AS term,
           generate_subscripts(string_split(f[5], ' '), 1)::INTEGER AS term_no
    FROM fields
    WHERE list_bool_and([regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                         AND coalesce(isfinite(try_cast(x AS DOUBLE)), false) FOR x IN f[3:4]])
)
SELECT line_no, term_no, split_part(term, '#', 1) AS word, f[1] AS pos,
       try_cast(split_part(term, '#', 2) AS INTEGER) AS sense_rank,
       try_cast(f[3] AS DOUBLE) - try_cast(f[4] AS DOUBLE) AS score
FROM terms
QUALIFY bool_and(regexp_full_match(term, '[^#]+#\d+')
                 AND coalesce(sense_rank BETWEEN 1 AND 999, false)) OVER (PARTITION BY line_no)
