SELECT fdc_id, label, [protein, fats, carbohydrates] AS features FROM g_rows
