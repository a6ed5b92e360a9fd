WITH quartiles AS (
    SELECT zone_id, quantile_cont(load, 0.25) AS q1, quantile_cont(load, 0.75) AS q3 FROM current_readings GROUP BY ALL
)
SELECT zone_id, year, month, day, hour, load
FROM current_readings JOIN quartiles USING (zone_id)
WHERE load BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
