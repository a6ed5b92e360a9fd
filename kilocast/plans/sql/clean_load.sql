SELECT series_id AS zone_id, year, month, day, hour, reading AS load, date, dayofweek
FROM clean_hours WHERE source = 'load'
