SELECT hour_label, hour, count(*) AS n_rows, count(*) - count(load) AS n_missing FROM delivered_hours GROUP BY ALL
