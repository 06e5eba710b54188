-- Every outline with its state code, if it has one.
SELECT region_id, state_name, country,
       if(country = 'United States of America', state_code, NULL) AS state_code
FROM state_shapes LEFT JOIN state_codes USING (state_name)
