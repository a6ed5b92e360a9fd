SELECT forecaster, zone_id, count(*) AS n_rows, avg(abs_pct_err) AS mape
FROM live_percentage_errors WHERE y_true <> 0 GROUP BY ALL
