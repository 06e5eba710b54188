-- uses: deliveries, text_words, word_scores
WITH texts AS (
    SELECT text, count(*) AS tokens, count_if(word = '') AS empty, count(score) AS known,
           count_if(score IS NULL AND lower(word) IN (SELECT word FROM word_scores)) AS misses
    FROM text_words
    GROUP BY text
)
SELECT coalesce(lang, 'und') AS lang, count(*) AS n_posts, sum(tokens)::BIGINT AS n_tokens,
       sum(empty)::BIGINT AS n_empty, sum(known)::BIGINT AS n_known,
       sum(misses)::BIGINT AS n_case_misses, count_if(known = 0)::BIGINT AS n_unmatched_posts,
       sum(known) / sum(tokens) AS coverage
FROM deliveries JOIN texts USING (text)
GROUP BY 1
