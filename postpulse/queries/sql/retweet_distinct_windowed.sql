-- uses: retweet_pairs
SELECT DISTINCT date_trunc('minute', created_at) + to_minutes(unnest(range(1, 6))) AS window_end,
       retweet_count, text
FROM retweet_pairs
