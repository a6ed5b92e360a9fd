SELECT * FROM placed_deliveries
QUALIFY row_number() OVER (PARTITION BY source, series_id, date ORDER BY received_at DESC, delivery_id DESC) = 1
