SELECT 'raw_load' AS stage, count(*) AS n_rows FROM load_history
UNION ALL SELECT 'raw_temp', count(*) FROM temp_history
UNION ALL SELECT 'long_load', count(*) FROM series_hours WHERE source = 'load'
UNION ALL SELECT 'long_temp', count(*) FROM series_hours WHERE source = 'temp'
UNION ALL SELECT 'clean_load', count(*) FROM clean_load
UNION ALL SELECT 'clean_temp', count(*) FROM clean_temperature
UNION ALL SELECT 'modelling', count(*) FROM modelling_table
UNION ALL SELECT 'forecast', count(*) FROM modelling_month
