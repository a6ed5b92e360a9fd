SELECT DISTINCT delivery_id, series_id AS zone_id, date, (received_at::DATE - date)::INT AS delay_days
FROM placed_deliveries WHERE source = 'load'
