SELECT feature_set, k, CAST(count(*) AS INTEGER) AS n_folds, avg(acc) AS mean_accuracy
FROM (SELECT feature_set, k, fold, count(*) FILTER (WHERE predicted = actual) / count(*) AS acc
      FROM knn_predictions GROUP BY ALL)
GROUP BY feature_set, k
