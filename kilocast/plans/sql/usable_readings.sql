SELECT * FROM timed_readings WHERE zone_id IS NOT NULL AND isfinite(load)
