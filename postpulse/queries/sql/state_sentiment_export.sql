-- uses: state_points
SELECT row_number() OVER (ORDER BY state_code)::INTEGER AS position, state_code,
       if(abs(avg(score)) <= 1e-9, 0, avg(score)) AS mean_score
FROM state_points
GROUP BY state_code
