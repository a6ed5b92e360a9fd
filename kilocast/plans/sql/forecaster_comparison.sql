WITH scores AS (
    SELECT forecaster, count(*) AS n_rows,
           CASE WHEN count(*) < 2 THEN NULL
                WHEN min(y_true) = max(y_true) THEN (max(abs(y_true - y_pred)) = 0)::DOUBLE
                ELSE 1 - avg((y_true - y_pred) ** 2) / var_pop(y_true) END AS r2,
           avg(abs_error) AS mae, list_avg(max(abs_error, 10)) AS worst10_mean
    FROM forecast_errors GROUP BY forecaster
)
SELECT *, 100 * (1 - worst10_mean / (SELECT nullif(worst10_mean, 0) FROM scores WHERE forecaster = 'persistence'))
              AS reduction_pct
FROM scores
