SELECT forecaster, zone_id, year, month, day, hour, load AS y_true, predicted_load AS y_pred,
       y_true - y_pred AS error, abs(y_true - y_pred) AS abs_error,
       100 * (y_true - y_pred) / nullif(y_true, 0) AS pct_error, abs(pct_error) AS abs_pct_err
FROM current_predictions JOIN clean_load USING (zone_id, year, month, day, hour)
