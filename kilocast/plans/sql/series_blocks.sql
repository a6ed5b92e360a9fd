WITH members AS (
    SELECT source, series_id, (row_number() OVER (PARTITION BY source ORDER BY series_id) - 1) // 64 AS slice
    FROM (SELECT DISTINCT source, series_id FROM clean_hours)
)
SELECT source, slice, year, month, day, hour, min(series_id) AS first_id, list(reading ORDER BY series_id) AS readings
FROM (SELECT DISTINCT source, slice, year, month, day, hour FROM clean_hours JOIN members USING (source, series_id))
JOIN members USING (source, slice)
LEFT JOIN clean_hours USING (source, series_id, year, month, day, hour)
GROUP BY source, slice, year, month, day, hour
