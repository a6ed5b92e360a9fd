SELECT source, series_id, year, month, day, date, (isodow(date) - 1)::INT AS dayofweek, delivery_id, received_at,
       generate_subscripts(readings, 1)::INT AS hour, unnest(readings) AS reading
FROM latest_deliveries
