SELECT n_products, median_calories FROM calorie_median
