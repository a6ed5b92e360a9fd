SELECT series_id AS zone_id, year, month, day, hour, reading AS load, delivery_id
FROM series_hours WHERE source = 'load'
