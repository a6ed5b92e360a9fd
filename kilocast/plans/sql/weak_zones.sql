SELECT zone_id, station_id, corr, abs_corr FROM station_map WHERE NOT strong
