-- uses: lexicon_senses
WITH RECURSIVE ordered AS (
    SELECT *, row_number() OVER (PARTITION BY word, pos ORDER BY line_no, term_no) AS step
    FROM lexicon_senses
), lists AS (
    SELECT word, pos, 0::BIGINT AS step, []::DOUBLE[] AS senses FROM ordered WHERE step = 1
    UNION ALL
    SELECT o.word, o.pos, o.step,
           list_resize(l.senses, o.sense_rank - 1, 0e0) || [o.score] || l.senses[o.sense_rank:]
    FROM lists l
    JOIN ordered o ON o.word = l.word AND o.pos = l.pos AND o.step = l.step + 1
), finished AS (
    SELECT word, pos, arg_max(senses, step) AS senses FROM lists GROUP BY ALL
), weighted AS (
    SELECT *, list_sum([senses[i] / i FOR i IN generate_series(1, len(senses))])
              / list_sum([1 / i FOR i IN generate_series(1, len(senses))]) AS mean
    FROM finished
)
SELECT word, pos, senses, if(abs(mean) <= 1e-9, 0, mean) AS score FROM weighted
