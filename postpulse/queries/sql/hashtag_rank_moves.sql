-- uses: top_hashtags
WITH places AS (
    SELECT window_end, tag, rank, NULL AS previous_rank FROM top_hashtags
    UNION ALL
    SELECT window_end + INTERVAL 1 MINUTE, tag, NULL, rank FROM top_hashtags
)
SELECT *, CASE WHEN previous_rank IS NULL THEN 'new' WHEN rank IS NULL THEN 'out'
               WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down'
               ELSE 'same' END AS move
FROM (
    SELECT window_end, tag, max(rank) AS rank, max(previous_rank) AS previous_rank
    FROM places
    GROUP BY ALL
)
