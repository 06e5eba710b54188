-- The tokens of each different text.
-- uses: text_prose
SELECT text, string_split(trim(regexp_replace(prose, '[^\pL\pN ]', '', 'g'), ' '), ' ') AS tokens
FROM text_prose
