SELECT year, month, day, hour FROM clean_load INTERSECT SELECT year, month, day, hour FROM clean_temperature
