-- uses: report_frames, top_hashtags, top_retweets
WITH lines AS (
    SELECT window_end, place, line FROM report_frames WHERE clock = 'created_at'
    UNION ALL
    SELECT window_end, rank, format('({},{})', n, tag) FROM top_hashtags
    UNION ALL
    SELECT window_end, 100 + rank, format('{} (retweeted {} times)', text, retweet_count)
    FROM top_retweets
)
SELECT window_end,
       (window_end AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles')::DATE AS report_date,
       string_agg(line, chr(10) ORDER BY place) AS block
FROM lines
GROUP BY window_end
HAVING min(place) = 0
