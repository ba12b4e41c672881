SELECT c.branded_food_category,
       CASE WHEN cm.branded_food_category IS NULL THEN 'absent' ELSE 'no_group' END AS reason,
       count(*) AS n_products
FROM classified c
LEFT JOIN category_map cm ON c.branded_food_category = cm.branded_food_category
LEFT JOIN group_lookup l ON c.branded_food_category = l.branded_food_category
WHERE l.branded_food_category IS NULL
GROUP BY c.branded_food_category, cm.branded_food_category
