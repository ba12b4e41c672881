SELECT smoothing, weighted_f1, accuracy FROM nb_f1 WHERE zfold = -1
