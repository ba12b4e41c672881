SELECT fdc_id, nutrient_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE amount IS NULL) AS n_null, min(amount) AS min_amount, max(amount) AS max_amount
FROM food_nutrient GROUP BY fdc_id, nutrient_id HAVING count(*) > 1
