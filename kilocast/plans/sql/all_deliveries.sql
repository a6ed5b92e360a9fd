-- Both raw histories with a date, where it is real, and their finite readings.
SELECT source, series_id, year, month, day, delivery_id, received_at,
       CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS date,
       [CASE WHEN isfinite(x) THEN x END FOR x IN
           [h1, h2, h3, h4, h5, h6, h7, h8, h9, h10, h11, h12,
            h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24]] AS readings
FROM (SELECT 'load' AS source, zone_id AS series_id, * FROM load_history
      UNION ALL BY NAME
      SELECT 'temp' AS source, station_id AS series_id, * FROM temp_history)
