SELECT zone_id, year, month, day, hour, temperature, dayofweek, load FROM modelling_table
