SELECT forecaster, make_date(year, month, day) AS date, count(*) AS n_rows,
       avg(error) AS bias, avg(abs_error) AS mae, sqrt(avg(error * error)) AS rmse
FROM live_residual_errors GROUP BY ALL
