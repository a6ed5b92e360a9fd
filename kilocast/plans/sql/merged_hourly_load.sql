SELECT zone_id, year, month, day, hour,
       CASE WHEN s.reading IS NULL OR f.received_at > s.received_at THEN f.load ELSE s.reading END AS load,
       CASE WHEN s.delivery_id IS NULL THEN 'inserted'
            WHEN f.load IS NOT NULL AND (s.reading IS NULL OR f.received_at > s.received_at) THEN 'updated'
            ELSE 'kept' END AS action
FROM (SELECT series_id AS zone_id, * FROM series_hours WHERE source = 'load') s
FULL JOIN current_readings f USING (zone_id, year, month, day, hour)
