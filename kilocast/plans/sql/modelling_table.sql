SELECT zone_id, l.year, l.month, l.day, hour, date, l.dayofweek, station_id, temp AS temperature, load
FROM clean_load l JOIN best_stations USING (zone_id) JOIN clean_temperature USING (station_id, date, hour)
