SELECT branded_food_category, category_groups_num, category_groups FROM group_lookup
