SELECT zone_id, year, month, day, hour, station_id, load, temp
FROM current_readings JOIN clean_temperature USING (year, month, day, hour)
WINDOW reading AS (PARTITION BY zone_id, year, month, day, hour)
QUALIFY row_number() OVER (reading ORDER BY temp, station_id) IN (1, count(*) OVER reading)
