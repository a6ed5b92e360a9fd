SELECT reading_id, zone_id, year, month, day, hour, load,
       if(load < low_fence, 'low', 'high') AS side, if(load < low_fence, low_fence, high_fence) AS fence
FROM usable_readings JOIN zone_fences USING (zone_id)
WHERE load NOT BETWEEN low_fence AND high_fence
