WITH pairs AS (
    SELECT zone_id, year, month, station_id, count(*) AS n_hours, corr(load, temp) AS corr
    FROM clean_load JOIN clean_temperature USING (year, month, day, hour)
    GROUP BY ALL
    HAVING min(load) < max(load) AND min(temp) < max(temp)
)
SELECT p.*, p.station_id IS NOT DISTINCT FROM b.station_id AS same_as_overall
FROM pairs p LEFT JOIN best_stations b USING (zone_id)
QUALIFY row_number() OVER (PARTITION BY zone_id, year, month ORDER BY round(abs(p.corr), 10) DESC, p.station_id) = 1
