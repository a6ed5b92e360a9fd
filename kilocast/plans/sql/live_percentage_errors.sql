SELECT *, 100 * (y_true - y_pred) / nullif(y_true, 0) AS pct_error, abs(pct_error) AS abs_pct_err FROM live_actuals
