-- uses: retweet_distinct_windowed
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY retweet_count DESC, text)::INTEGER AS rank,
       retweet_count, text
FROM retweet_distinct_windowed
QUALIFY rank <= 3
