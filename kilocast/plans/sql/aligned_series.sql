SELECT source, series_id, year, month, day, hour, reading
FROM clean_hours SEMI JOIN common_timestamps USING (year, month, day, hour)
