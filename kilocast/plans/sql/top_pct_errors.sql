SELECT forecaster,
       (row_number() OVER (
           PARTITION BY forecaster ORDER BY round(abs_pct_err, 6) DESC, zone_id, year, month, day, hour
       ))::INT AS error_rank,
       zone_id, year, month, day, hour, y_true, y_pred, abs_error, pct_error
FROM forecast_errors WHERE y_true <> 0 QUALIFY error_rank <= 10
