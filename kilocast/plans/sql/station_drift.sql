WITH pairs AS (
    SELECT zone_id, station_id, count(*) AS n_hours, corr(load, temp) AS corr
    FROM fenced_readings JOIN clean_temperature USING (date, hour)
    GROUP BY ALL
    HAVING min(load) < max(load) AND min(temp) < max(temp)
)
SELECT p.*, p.station_id IS DISTINCT FROM b.station_id AS changed
FROM pairs p LEFT JOIN best_stations b USING (zone_id)
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY round(abs(p.corr), 10) DESC, p.station_id) = 1
