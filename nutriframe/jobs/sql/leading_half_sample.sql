, lh_ordered AS (
  SELECT *, row_number() OVER (ORDER BY branded_food_category, fdc_id) AS pos, count(*) OVER () AS n_all
  FROM nonzero
),
lh_pool AS (
  SELECT *, ('0x' || substr(md5('42:' || CAST(fdc_id AS VARCHAR)), 1, 8))::BIGINT AS h
  FROM lh_ordered WHERE pos <= floor(n_all / 2)
),
lh_ranked AS (SELECT *, row_number() OVER (ORDER BY h, fdc_id) AS rk FROM lh_pool)
SELECT fdc_id, branded_food_category, protein, fats, carbohydrates, sugars, fiber, calories_category
FROM lh_ranked WHERE rk <= floor(0.02 * n_all / 2)
