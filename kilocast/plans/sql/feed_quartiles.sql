WITH messages AS (
    SELECT reading_id, zone_id, CASE WHEN isfinite(load) THEN load END AS load FROM load_feed
), quartiles AS (
    SELECT zone_id, quantile_cont(load, 0.25) AS q1, quantile_cont(load, 0.75) AS q3, q3 - q1 AS iqr
    FROM messages GROUP BY zone_id
)
SELECT reading_id, zone_id, load, q1, q3, iqr, coalesce(load BETWEEN q1 - 1.5 * iqr AND q3 + 1.5 * iqr, false) AS inside
FROM messages JOIN quartiles USING (zone_id)
