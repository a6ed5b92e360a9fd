SELECT forecaster, zone_id, year, month, day, hour, load AS y_true, predicted_load AS y_pred
FROM current_predictions JOIN current_readings USING (zone_id, year, month, day, hour)
