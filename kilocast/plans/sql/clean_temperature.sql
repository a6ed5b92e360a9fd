SELECT series_id AS station_id, year, month, day, hour, reading AS temp, date, dayofweek
FROM clean_hours WHERE source = 'temp'
