SELECT current_readings.* FROM current_readings JOIN zone_fences USING (zone_id)
WHERE load BETWEEN low_fence AND high_fence
