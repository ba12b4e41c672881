SELECT fdc_id, calories, protein, carbohydrates, fats, sugars, fiber,
       list_filter([CASE WHEN calories > 1000 THEN 'calories' END, CASE WHEN protein > 100 THEN 'protein' END,
                    CASE WHEN carbohydrates > 100 THEN 'carbohydrates' END, CASE WHEN fats > 100 THEN 'fats' END,
                    CASE WHEN sugars > 100 THEN 'sugars' END, CASE WHEN fiber > 100 THEN 'fiber' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM filled
WHERE NOT (calories <= 1000 AND protein <= 100 AND carbohydrates <= 100 AND fats <= 100
           AND sugars <= 100 AND fiber <= 100)
