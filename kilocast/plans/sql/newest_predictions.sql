SELECT zone_id, year, month, day, hour, predicted_load FROM usable_predictions
QUALIFY row_number() OVER (PARTITION BY zone_id, date, hour ORDER BY issued_at DESC, forecast_id DESC) = 1
