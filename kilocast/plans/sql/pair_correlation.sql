SELECT zone_id, station_id, count(*) AS n_hours, corr(load, temp) AS corr, abs(corr(load, temp)) AS abs_corr
FROM clean_load JOIN clean_temperature USING (date, hour)
WHERE date < (SELECT origin FROM learning_limit)
GROUP BY zone_id, station_id
HAVING min(load) < max(load) AND min(temp) < max(temp)
