SELECT * FROM usable_predictions
QUALIFY row_number() OVER (PARTITION BY forecaster, zone_id, date, hour ORDER BY issued_at DESC, forecast_id DESC) = 1
