SELECT measure, nutrient_name, nutrient_id, n_ids FROM measure_ids
