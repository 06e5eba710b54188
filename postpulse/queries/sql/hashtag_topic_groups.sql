-- uses: hashtag_cooccurrence
WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS other
    FROM hashtag_cooccurrence
    WHERE 11 * n_both >= n_a + n_b
), reach AS (
    SELECT tag, tag AS origin FROM links
    UNION
    SELECT other, origin FROM reach JOIN links USING (tag) WHERE origin < other
)
SELECT tag, group_tag, count(*) OVER (PARTITION BY group_tag) AS group_size, n_links
FROM (SELECT tag, min(origin) AS group_tag FROM reach GROUP BY tag)
JOIN (SELECT tag, count(*) AS n_links FROM links GROUP BY tag) USING (tag)
