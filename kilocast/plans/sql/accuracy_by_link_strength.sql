SELECT forecaster, CASE strong WHEN true THEN 'strong' WHEN false THEN 'weak' ELSE 'unmapped' END AS link,
       count(DISTINCT zone_id) AS n_zones, count(*) AS n_rows, avg(abs_error) AS mae, avg(abs_pct_err) AS mape
FROM forecast_errors LEFT JOIN station_map USING (zone_id) GROUP BY ALL
