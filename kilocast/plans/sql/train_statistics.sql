SELECT avg(zone_id) AS zone_id_mean,
       if(min(zone_id) < max(zone_id), stddev_pop(zone_id), 1) AS zone_id_deviation,
       avg(temperature) AS temperature_mean,
       if(min(temperature) < max(temperature), stddev_pop(temperature), 1) AS temperature_deviation,
       avg(hour) AS hour_mean,
       if(min(hour) < max(hour), stddev_pop(hour), 1) AS hour_deviation,
       avg(dayofweek) AS dayofweek_mean,
       if(min(dayofweek) < max(dayofweek), stddev_pop(dayofweek), 1) AS dayofweek_deviation,
       avg(month) AS month_mean,
       if(min(month) < max(month), stddev_pop(month), 1) AS month_deviation
FROM ordered_split WHERE split = 'train' HAVING count(*) > 0
