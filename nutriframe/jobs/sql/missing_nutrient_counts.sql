SELECT m.measure, count(*) AS n_products,
       count(*) FILTER (WHERE CASE m.measure WHEN 'protein' THEN g.protein WHEN 'carbohydrates' THEN g.carbohydrates
                                   WHEN 'fats' THEN g.fats WHEN 'sugars' THEN g.sugars ELSE g.fiber END IS NULL) AS n_missing
FROM grouped g CROSS JOIN (SELECT measure FROM measures WHERE measure <> 'calories') m
GROUP BY m.measure
