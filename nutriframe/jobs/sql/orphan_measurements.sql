SELECT fn.fdc_id, count(*) AS n_rows, any_value(f.data_type) AS data_type
FROM food_nutrient fn LEFT JOIN food f ON fn.fdc_id = f.fdc_id
WHERE fn.fdc_id NOT IN (SELECT fdc_id FROM branded_food)
GROUP BY fn.fdc_id
