WITH sent AS (
    SELECT DISTINCT delivery_id, zone_id, hour, load FROM delivered_hours WHERE load IS NOT NULL
), fences AS (
    SELECT zone_id, quantile_cont(load, 0.25) AS q1, quantile_cont(load, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM sent GROUP BY zone_id
)
SELECT delivery_id, zone_id, count(*)::INT AS n_readings,
       (count(*) FILTER (load < low_fence))::INT AS n_low,
       (count(*) FILTER (load > high_fence))::INT AS n_high,
       max(greatest(low_fence - load, load - high_fence)) AS max_excess
FROM sent JOIN fences USING (zone_id)
GROUP BY delivery_id, zone_id
HAVING n_low + n_high > 0
