-- Each token of each different text, with its word score if it has one.
-- uses: text_tokens, word_scores
SELECT text, word, n_tokens, score
FROM (SELECT text, unnest(tokens) AS word, len(tokens) AS n_tokens FROM text_tokens)
LEFT JOIN word_scores USING (word)
