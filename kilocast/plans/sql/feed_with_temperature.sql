SELECT zone_id, year, month, day, hour, load, station_id, temp AS temperature
FROM current_readings JOIN best_stations USING (zone_id)
JOIN clean_temperature USING (station_id, year, month, day, hour)
