WITH hours AS (
    SELECT source, series_id, date, generate_subscripts(readings, 1) AS hour, unnest(readings) AS reading
    FROM placed_deliveries
), conflicts AS (
    SELECT source, series_id, date FROM hours GROUP BY source, series_id, date, hour HAVING count(DISTINCT reading) > 1
)
SELECT source, series_id, year, month, day, count(*) AS n_rows, count(DISTINCT delivery_id) AS n_deliveries,
       (SELECT count(*) FROM conflicts c
        WHERE c.source = d.source AND c.series_id = d.series_id AND c.date = d.date)::INT AS n_conflict_hours,
       last(delivery_id ORDER BY received_at, delivery_id) AS latest_delivery_id
FROM placed_deliveries d
GROUP BY source, series_id, year, month, day, date
HAVING count(*) > 1
