SELECT DISTINCT source, delivery_id, series_id,
       CASE WHEN series_id IS NULL OR year IS NULL OR month IS NULL OR day IS NULL
            THEN 'missing_key' ELSE 'impossible_date' END AS reason,
       list_count(readings)::INT AS n_readings
FROM all_deliveries
WHERE series_id IS NULL OR date IS NULL
