-- using learning_limit = holdout_start
SELECT zone_id, year, month, day, hour, station_id, temperature, dayofweek, load,
       if(date < origin, 'train', 'test') AS split
FROM modelling_table CROSS JOIN learning_limit
WHERE date < origin + 7
