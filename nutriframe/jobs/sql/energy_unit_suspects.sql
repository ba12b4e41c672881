, energy AS (
  SELECT b.fdc_id, calories, 4 * protein + 4 * carbohydrates + 9 * fats AS expected_kcal, calories / 4.184 AS converted_kcal
  FROM branded_food b JOIN measure_pivot m ON b.fdc_id = m.fdc_id)
SELECT *, calories <= 1000 AS passes_range FROM energy
WHERE expected_kcal > 0 AND abs(converted_kcal - expected_kcal) <= 0.2 * expected_kcal
