SELECT *, (row_number() OVER (PARTITION BY zone_id ORDER BY round(abs_corr, 10) DESC, station_id))::INT AS station_rank
FROM pair_correlation
