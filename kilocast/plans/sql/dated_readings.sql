SELECT reading_id, zone_id, year, month, day, hour, date, dayofweek FROM timed_readings
