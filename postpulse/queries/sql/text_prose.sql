-- Each different text without contractions, links, mentions, hashtags and the word RT.
WITH unlinked AS (
    SELECT text, regexp_replace(
               regexp_replace(text, '''(s|m|re|ve)', '', 'g'),
               '(^|[^\pL\p{Nd}_])(https?|ftp|file)://[-\w+&@#/%?=~|!:,.;]*[-\w+&@#/%=~|]',
               '\1', 'g') AS rest
    FROM (SELECT DISTINCT text FROM posts WHERE text IS NOT NULL)
)
SELECT text, array_to_string(
           [piece FOR piece IN regexp_extract_all(rest, '(?s)[@#]\w*|[\pL\p{Nd}_]+|.')
            IF piece <> 'RT' AND piece[1] NOT IN ('@', '#')] || [''], '') AS prose
FROM unlinked
