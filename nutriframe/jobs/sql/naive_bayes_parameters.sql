SELECT smoothing, label, f.feature, log_prior,
       CASE f.feature WHEN 'protein' THEN th1 WHEN 'fats' THEN th2 ELSE th3 END AS log_theta
FROM nb_params CROSS JOIN (VALUES ('protein'), ('fats'), ('carbohydrates')) f(feature)
WHERE zfold = -1
