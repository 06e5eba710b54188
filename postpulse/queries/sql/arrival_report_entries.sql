-- The hashtag and retweet lines of every window of arrival time, with their place in the block.
-- uses: deliveries, top_hashtags_by_arrival
WITH pairs AS (
    SELECT received_at, retweet_count, replace(text, chr(10), ' ') AS flat_text,
           dense_rank() OVER (ORDER BY retweet_count DESC, flat_text) AS pair_no
    FROM deliveries
    WHERE retweet_count IS NOT NULL AND text IS NOT NULL
), seen AS (
    SELECT DISTINCT pair_no,
           date_trunc('minute', received_at) + to_minutes(unnest(range(1, 301))) AS window_end
    FROM pairs
), leaders AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY pair_no) AS rank
    FROM seen
    QUALIFY rank <= 3
)
SELECT window_end, rank AS place, format('({},{})', n, tag) AS line FROM top_hashtags_by_arrival
UNION
SELECT window_end, 100 + rank, format('{} (retweeted {} times)', flat_text, retweet_count)
FROM leaders JOIN pairs USING (pair_no)
