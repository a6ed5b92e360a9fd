SELECT delivery_id, series_id AS zone_id, year, month, day, 'h' || generate_subscripts(readings, 1) AS hour_label,
       generate_subscripts(readings, 1)::INT AS hour, unnest(readings) AS load
FROM all_deliveries WHERE source = 'load'
