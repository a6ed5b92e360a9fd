SELECT zone_id, year, month, day, hour, split, z_zone_id, z_temperature, z_hour, z_dayofweek, z_month FROM scaled_split
