SELECT branded_food_category, first_fdc_id,
       row_number() OVER (ORDER BY first_fdc_id) AS appearance_rank, n_products
FROM (SELECT branded_food_category, min(fdc_id) AS first_fdc_id, count(*) AS n_products
      FROM classified GROUP BY branded_food_category)
