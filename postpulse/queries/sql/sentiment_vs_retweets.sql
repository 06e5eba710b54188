-- uses: deliveries, scored_posts
WITH peaks AS (
    SELECT original_post_id AS post_id, max(retweet_count) AS peak FROM deliveries GROUP BY 1
)
SELECT polarity, count(*) AS n_posts, count(peak) AS n_retweeted, avg(peak) AS mean_peak,
       median(peak::DOUBLE) AS median_peak
FROM scored_posts LEFT JOIN peaks USING (post_id)
WHERE is_first AND lang = 'en' AND NOT is_retweet
GROUP BY polarity
