, coverage_products AS (
  SELECT DISTINCT fdc_id, data_source, market_country FROM branded_food
)
SELECT c.data_source, c.market_country, count(*) AS n_products,
       count(p.calories) / count(*) AS share_calories,
       count(p.protein) / count(*) AS share_protein,
       count(p.carbohydrates) / count(*) AS share_carbohydrates,
       count(p.fats) / count(*) AS share_fats,
       count(p.sugars) / count(*) AS share_sugars,
       count(p.fiber) / count(*) AS share_fiber
FROM coverage_products c LEFT JOIN measure_pivot p ON c.fdc_id = p.fdc_id
GROUP BY c.data_source, c.market_country
