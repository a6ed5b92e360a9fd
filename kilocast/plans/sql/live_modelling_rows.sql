SELECT zone_id, year, month, day, hour, station_id, temp AS temperature, r.dayofweek, load
FROM fenced_readings r JOIN best_stations USING (zone_id)
JOIN clean_temperature USING (station_id, year, month, day, hour)
