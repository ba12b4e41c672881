SELECT * EXCLUDE (branded_food_category) FROM nonzero
