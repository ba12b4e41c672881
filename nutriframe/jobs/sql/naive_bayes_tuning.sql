SELECT 'smoothing=' || CAST(CAST(smoothing AS INTEGER) AS VARCHAR) AS setting, avg(weighted_f1) AS mean_f1
FROM nb_f1 WHERE zfold >= 0 GROUP BY smoothing
