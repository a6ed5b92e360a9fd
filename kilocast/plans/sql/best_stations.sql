SELECT zone_id, station_id, n_hours, corr, abs_corr FROM ranked_stations WHERE station_rank = 1
