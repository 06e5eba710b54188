-- uses: lexicon_senses
SELECT line_no, line
FROM lexicon_lines ANTI JOIN lexicon_senses USING (line_no)
WHERE line <> '' AND line NOT LIKE '#%'
