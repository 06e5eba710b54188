-- uses: tag_uses
SELECT regexp_replace(lower(tag), '[^\pL\pN]', '', 'g') AS folded_tag, sum(uses)::BIGINT AS n,
       count(*) AS n_spellings, first(tag ORDER BY uses DESC, tag) AS top_spelling,
       max(uses) AS top_n
FROM (SELECT tag, count(*) AS uses FROM tag_uses GROUP BY tag)
WHERE folded_tag <> ''
GROUP BY folded_tag
