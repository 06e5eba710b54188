-- uses: retweet_pairs
WITH pairs AS (
    SELECT *, dense_rank() OVER (ORDER BY retweet_count DESC, text) AS pair_no FROM retweet_pairs
), seen AS (
    SELECT DISTINCT pair_no,
           date_trunc('minute', created_at) + to_minutes(unnest(range(1, 301))) AS window_end
    FROM pairs
), leaders AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY pair_no)::INTEGER AS rank
    FROM seen
    QUALIFY rank <= 3
)
SELECT DISTINCT window_end, rank, retweet_count, text FROM leaders JOIN pairs USING (pair_no)
