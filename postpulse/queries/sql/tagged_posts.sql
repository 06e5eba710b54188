-- Every delivery with the list of its hashtags.
-- uses: deliveries
SELECT *, [replace(piece, '#', '') FOR piece IN regexp_split_to_array(text, '[ .,:\n\t]')
           IF starts_with(piece, '#')] AS tags
FROM deliveries
