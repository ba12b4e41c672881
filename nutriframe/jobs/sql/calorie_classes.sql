SELECT fdc_id, calories, calories_category FROM classified
