-- uses: top_hashtags
WITH marked AS (
    SELECT *, lag(window_end) OVER (PARTITION BY tag ORDER BY window_end)
                  IS DISTINCT FROM window_end - INTERVAL 1 MINUTE AS is_start
    FROM top_hashtags
), numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY tag ORDER BY window_end) AS spell FROM marked
)
SELECT tag, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS n_windows, min(rank) AS best_rank, max(n) AS peak_n,
       first(window_end ORDER BY n DESC, window_end) AS peak_window_end
FROM numbered
GROUP BY tag, spell
