SELECT unnest([0.25, 0.5, 0.75, 0.9]::DOUBLE[]) AS prob,
       unnest(quantile_cont(abs_corr, [0.25, 0.5, 0.75, 0.9])) AS value
FROM best_stations
