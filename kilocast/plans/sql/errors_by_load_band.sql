SELECT forecaster,
       CASE WHEN y_true = 0 THEN 'zero' WHEN y_true < q1 THEN 'low' WHEN y_true > q3 THEN 'high' ELSE 'middle' END
           AS band,
       count(*) AS n_rows, avg(error) AS bias, avg(abs_error) AS mae, avg(abs_pct_err) AS mape
FROM forecast_errors JOIN zone_fences USING (zone_id) GROUP BY ALL
