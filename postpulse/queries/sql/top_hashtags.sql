-- uses: hashtag_counts_sliding
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag)::INTEGER AS rank, tag, n
FROM hashtag_counts_sliding
QUALIFY rank <= 25
