SELECT row_number() OVER () AS query_id, zone_id, year, month, day, hour, dayofweek, station_id, temp AS temperature
FROM best_stations JOIN clean_temperature USING (station_id)
WHERE date BETWEEN DATE '2008-06-01' AND DATE '2008-06-07'
