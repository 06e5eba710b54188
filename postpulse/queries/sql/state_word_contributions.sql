-- uses: state_posts, text_words
WITH words AS (
    SELECT state_code, if(w.score > 0, 'positive', 'negative') AS side, word, count(*) AS n,
           sum(w.score / n_tokens / n_rows) AS contribution
    FROM (SELECT *, count(*) OVER (PARTITION BY state_code) AS n_rows FROM state_posts)
    JOIN text_words w USING (text)
    WHERE w.score <> 0
    GROUP BY ALL
)
SELECT state_code, side,
       row_number() OVER (
           PARTITION BY state_code, side
           ORDER BY round(abs(contribution), 9) DESC, word)::INTEGER AS rank,
       word, n, contribution
FROM words
QUALIFY rank <= 10
