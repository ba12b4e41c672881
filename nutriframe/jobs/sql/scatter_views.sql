SELECT 1 AS view, fdc_id, carbohydrates AS x, 'fats' AS y_name, fats AS y, calories_category AS colour FROM one_percent
UNION ALL SELECT 2, fdc_id, carbohydrates, 'protein', protein, calories_category FROM one_percent
UNION ALL SELECT 3, fdc_id, carbohydrates, 'fats', fats, category_groups FROM one_percent
UNION ALL SELECT 4, fdc_id, carbohydrates, 'protein', protein, category_groups FROM one_percent
UNION ALL SELECT 5, fdc_id, carbohydrates, 'sugars', sugars, category_groups FROM one_percent
UNION ALL SELECT 6, fdc_id, carbohydrates, 'fiber', fiber, category_groups FROM one_percent
