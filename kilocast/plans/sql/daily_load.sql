WITH judged AS (
    SELECT *, received_at > date + INTERVAL 1 DAY + INTERVAL 72 HOUR AS late FROM usable_readings
), counted AS (
    SELECT * FROM judged
    QUALIFY late OR row_number() OVER (
        PARTITION BY zone_id, date, hour, late ORDER BY received_at DESC, reading_id DESC
    ) = 1
)
SELECT zone_id, date, (count(*) FILTER (NOT late))::INT AS n_hours,
       sum(load) FILTER (NOT late) AS total_kwh, max(load) FILTER (NOT late) AS peak_load,
       first(hour ORDER BY load DESC, hour) FILTER (NOT late) AS peak_hour, count(*) FILTER (late) AS n_late
FROM counted GROUP BY zone_id, date
