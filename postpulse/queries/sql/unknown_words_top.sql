-- uses: deliveries, text_words, word_scores
WITH counts AS (
    SELECT word, count(*) AS n, count(DISTINCT user_id) AS n_users
    FROM deliveries JOIN text_words USING (text)
    WHERE lang = 'en' AND word <> '' AND score IS NULL
    GROUP BY word
)
SELECT row_number() OVER (ORDER BY n DESC, counts.word)::INTEGER AS rank, counts.*,
       score AS lower_case_score
FROM counts LEFT JOIN word_scores ON word_scores.word = lower(counts.word)
QUALIFY rank <= 1000
