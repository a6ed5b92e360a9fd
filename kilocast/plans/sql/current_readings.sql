SELECT * FROM usable_readings
QUALIFY row_number() OVER (PARTITION BY zone_id, date, hour ORDER BY received_at DESC, reading_id DESC) = 1
