-- uses: lexicon_senses
WITH sums AS (
    SELECT word, pos, sum(score / sense_rank) AS total, max(sense_rank) AS last_rank
    FROM lexicon_senses
    GROUP BY ALL
)
SELECT word, pos, if(abs(mean) <= 1e-9, 0, mean) AS score
FROM (SELECT *, total / list_sum([1 / i FOR i IN generate_series(1, last_rank)]) AS mean FROM sums)
