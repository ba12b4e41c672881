SELECT smoothing, fdc_id, label, predicted FROM nb_pred WHERE zfold = -1
