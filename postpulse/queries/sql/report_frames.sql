-- The three fixed lines of each report block, by posting time, by arrival time, and by a clock that
-- runs on for ten minutes after the last arrival.
-- uses: deliveries
WITH minutes AS (
    SELECT unnest(['created_at', 'received_at', 'running on', 'running on']) AS clock,
           date_trunc('minute', unnest([created_at, received_at, received_at, received_at]))
               + to_minutes(unnest([1, 1, 1, 10])) AS window_end
    FROM deliveries
), windows AS (
    SELECT clock,
           unnest(generate_series(min(window_end), max(window_end), INTERVAL 1 MINUTE)) AS window_end
    FROM minutes
    GROUP BY clock
), labelled AS (
    SELECT *, [strftime(bound AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles',
                        '%m/%d/%Y %H:%M:%S')
               FOR bound IN [window_end - INTERVAL 5 MINUTE, window_end]] AS bounds
    FROM windows
)
SELECT clock, window_end, unnest([0, 100, 200]) AS place,
       unnest([
           format('Top 25 hashtags captured from {} to {} (Pacific Time):', bounds[1], bounds[2]),
           '3 most retweeted Tweets in this time window:',
           repeat('-', 46)]) AS line
FROM labelled
