SELECT series_id AS zone_id, year, month, day,
       readings[1] AS h1, readings[2] AS h2, readings[3] AS h3, readings[4] AS h4,
       readings[5] AS h5, readings[6] AS h6, readings[7] AS h7, readings[8] AS h8,
       readings[9] AS h9, readings[10] AS h10, readings[11] AS h11, readings[12] AS h12,
       readings[13] AS h13, readings[14] AS h14, readings[15] AS h15, readings[16] AS h16,
       readings[17] AS h17, readings[18] AS h18, readings[19] AS h19, readings[20] AS h20,
       readings[21] AS h21, readings[22] AS h22, readings[23] AS h23, readings[24] AS h24,
       delivery_id
FROM latest_deliveries WHERE source = 'load'
