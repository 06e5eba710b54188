-- uses: stream_state_sentiment
SELECT row_number() OVER (ORDER BY state_code)::INTEGER AS position, state_code, mean_score
FROM stream_state_sentiment
