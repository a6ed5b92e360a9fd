SELECT zone_id, year, month, day, hour, load, station_id FROM clean_load JOIN best_stations USING (zone_id)
