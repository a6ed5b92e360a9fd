SELECT (row_number() OVER (ORDER BY zone_id, date, hour))::INT AS position, * FROM clean_load QUALIFY position <= 5
