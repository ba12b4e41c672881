SELECT fdc_id, carbohydrates_before, carbohydrates AS carbohydrates_after, sugars, fiber
FROM curated WHERE carbohydrates_before < greatest(sugars, fiber)
