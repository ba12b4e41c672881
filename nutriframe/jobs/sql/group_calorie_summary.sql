SELECT category_groups_num, category_groups, count(*) AS n_products,
       count(*) FILTER (WHERE calories_category = 'HIGH') AS n_high, avg(calories) AS mean_calories
FROM curated GROUP BY category_groups_num, category_groups
