SELECT zone_id, year, month, day, hour, load,
       row_number() OVER (ORDER BY md5(concat_ws('|', 42, zone_id, year, month, day, hour)), zone_id, date, hour)
           - 1 AS position
FROM clean_load
