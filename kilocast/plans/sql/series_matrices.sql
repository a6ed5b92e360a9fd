SELECT year, month, day, hour,
       coalesce(list(reading ORDER BY series_id) FILTER (source = 'load'), []) AS loads,
       coalesce(list(reading ORDER BY series_id) FILTER (source = 'temp'), []) AS temps
FROM (SELECT DISTINCT year, month, day, hour FROM clean_hours)
CROSS JOIN (SELECT DISTINCT source, series_id FROM clean_hours)
LEFT JOIN clean_hours USING (source, series_id, year, month, day, hour)
GROUP BY year, month, day, hour
