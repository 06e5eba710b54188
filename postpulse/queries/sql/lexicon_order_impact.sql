-- uses: state_posts, text_words, word_scores_by_rank
WITH rescored AS (
    SELECT text, avg(coalesce(r.score, 0)) AS mean, if(abs(mean) <= 1e-9, 0, mean) AS new_score
    FROM text_words LEFT JOIN word_scores_by_rank r USING (word)
    GROUP BY text
), compared AS (
    SELECT state_code, score, new_score,
           if(abs(score - new_score) <= 1e-9, 0, abs(score - new_score)) AS change
    FROM state_posts JOIN rescored USING (text)
)
SELECT state_code, count(*) AS n_posts, if(abs(avg(score)) <= 1e-9, 0, avg(score)) AS mean_old,
       if(abs(avg(new_score)) <= 1e-9, 0, avg(new_score)) AS mean_new,
       if(avg(change) <= 1e-9, 0, avg(change)) AS mean_abs_change,
       count(*) FILTER (sign(score) <> sign(new_score)) AS n_sign_changes
FROM compared
GROUP BY state_code
