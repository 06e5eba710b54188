-- Every delivery that has a text, with its lexicon score.
-- uses: deliveries, text_words
SELECT deliveries.*, if(abs(mean) <= 1e-9, 0, mean) AS score,
       ['negative', 'neutral', 'positive'][sign(score)::INTEGER + 2] AS polarity
FROM deliveries
JOIN (SELECT text, avg(coalesce(score, 0)) AS mean FROM text_words GROUP BY text) USING (text)
