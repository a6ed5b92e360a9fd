SELECT *, y_true - y_pred AS error, abs(y_true - y_pred) AS abs_error FROM live_actuals
