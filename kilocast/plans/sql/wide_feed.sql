SELECT zone_id, year, month, day,
       max(load) FILTER (hour = 1) AS h1, max(load) FILTER (hour = 2) AS h2,
       max(load) FILTER (hour = 3) AS h3, max(load) FILTER (hour = 4) AS h4,
       max(load) FILTER (hour = 5) AS h5, max(load) FILTER (hour = 6) AS h6,
       max(load) FILTER (hour = 7) AS h7, max(load) FILTER (hour = 8) AS h8,
       max(load) FILTER (hour = 9) AS h9, max(load) FILTER (hour = 10) AS h10,
       max(load) FILTER (hour = 11) AS h11, max(load) FILTER (hour = 12) AS h12,
       max(load) FILTER (hour = 13) AS h13, max(load) FILTER (hour = 14) AS h14,
       max(load) FILTER (hour = 15) AS h15, max(load) FILTER (hour = 16) AS h16,
       max(load) FILTER (hour = 17) AS h17, max(load) FILTER (hour = 18) AS h18,
       max(load) FILTER (hour = 19) AS h19, max(load) FILTER (hour = 20) AS h20,
       max(load) FILTER (hour = 21) AS h21, max(load) FILTER (hour = 22) AS h22,
       max(load) FILTER (hour = 23) AS h23, max(load) FILTER (hour = 24) AS h24
FROM current_readings GROUP BY ALL
