SELECT fdc_id, nutrient_id, n_rows, n_ids, mean_amount FROM pair_means
