-- uses: top_hashtags, tagged_posts, scored_posts
WITH uses AS (
    SELECT created_at, score, unnest(list_distinct(tags)) AS tag
    FROM scored_posts JOIN (SELECT DISTINCT text, tags FROM tagged_posts) USING (text)
    WHERE lang = 'en'
), windowed AS (
    SELECT date_trunc('minute', created_at) + to_minutes(unnest(range(1, 6))) AS window_end, tag, score
    FROM uses
)
SELECT window_end, rank, tag, n, count(score) AS n_scored,
       if(abs(avg(score)) <= 1e-9, 0, avg(score)) AS mean_score
FROM top_hashtags LEFT JOIN windowed USING (window_end, tag)
GROUP BY window_end, rank, tag, n
