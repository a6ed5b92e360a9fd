SELECT forecaster,
       (row_number() OVER (PARTITION BY forecaster ORDER BY abs_error DESC, zone_id, year, month, day, hour))::INT
           AS error_rank,
       zone_id, year, month, day, hour, y_true, y_pred, abs_error, abs_pct_err
FROM forecast_errors QUALIFY error_rank <= 10
