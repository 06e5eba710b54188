-- uses: scored_posts
WITH cells AS (
    SELECT label, unnest(['negative', 'neutral', 'positive']) AS polarity
    FROM (SELECT unnest(['negative', 'neutral', 'positive']) AS label)
), rated AS (
    SELECT post_id, label, polarity FROM scored_posts JOIN post_labels USING (post_id) WHERE is_first
)
SELECT label, polarity AS predicted, count(post_id) AS n_posts,
       count(post_id) / nullif(sum(count(post_id)) OVER (PARTITION BY label), 0) AS share_of_label
FROM cells LEFT JOIN rated USING (label, polarity)
GROUP BY label, polarity
