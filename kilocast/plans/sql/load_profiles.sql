SELECT zone_id, dayofweek, hour, count(*) AS n_readings, avg(load) AS mean_load,
       quantile_cont(load, 0.25) AS q1, quantile_cont(load, 0.5) AS median_load, quantile_cont(load, 0.75) AS q3
FROM clean_load WHERE date < DATE '2008-06-01' GROUP BY ALL
