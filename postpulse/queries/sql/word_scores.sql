-- uses: lexicon_scores
SELECT word, count(*)::INTEGER AS n_pos,
       if(abs(100 * avg(score)) <= 1e-9, 0, 100 * avg(score)) AS score
FROM lexicon_scores
WHERE pos IN ('n', 'a', 'r', 'v')
GROUP BY word
