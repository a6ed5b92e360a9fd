SELECT zone_id, floor(temperature / 5)::BIGINT * 5 AS band, count(*) AS n_hours,
       avg(load) AS mean_load, min(load) AS min_load, max(load) AS max_load
FROM modelling_table WHERE date < DATE '2008-06-01' GROUP BY ALL
