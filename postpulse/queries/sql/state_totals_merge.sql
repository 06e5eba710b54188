-- uses: state_points
WITH dated AS (SELECT line_id, make_timestamp(epoch_us(written_at))::DATE AS day FROM score_lines)
SELECT load_date, state_code, count_if(day = load_date)::BIGINT AS n_new, count(*) AS n_points,
       if(abs(avg(score)) <= 1e-9, 0, avg(score)) AS mean_score
FROM state_points
JOIN dated USING (line_id)
JOIN (SELECT DISTINCT day AS load_date FROM dated) ON day <= load_date
GROUP BY load_date, state_code
