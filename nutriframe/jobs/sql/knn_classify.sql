SELECT feature_set, k, fdc_id, actual, predicted FROM knn_predictions
