SELECT fdc_id, fold FROM nonzero_folds
