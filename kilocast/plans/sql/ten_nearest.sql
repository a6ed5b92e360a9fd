-- Each query's ten nearest training rows. Its tenth nearest among those of the same weekday, month and three hours
-- limits the distance, which spares comparing it with calendar slots that lie farther away than that.
WITH queries AS (
    SELECT query_id, hour, dayofweek, month,
           (zone_id - s.zone_id_mean) / s.zone_id_deviation AS z_zone_id,
           (temperature - s.temperature_mean) / s.temperature_deviation AS z_temperature,
           (hour - s.hour_mean) / s.hour_deviation AS z_hour,
           (dayofweek - s.dayofweek_mean) / s.dayofweek_deviation AS z_dayofweek,
           (month - s.month_mean) / s.month_deviation AS z_month
    FROM neighbour_queries CROSS JOIN train_statistics s
), train AS (
    SELECT * FROM scaled_split WHERE split = 'train'
), limits AS (
    SELECT query_id,
           min((q.z_zone_id - t.z_zone_id) * (q.z_zone_id - t.z_zone_id)
               + (q.z_temperature - t.z_temperature) * (q.z_temperature - t.z_temperature)
               + (q.z_hour - t.z_hour) * (q.z_hour - t.z_hour), 10)[10] + 1e-8 AS reach
    FROM queries q JOIN train t
      ON q.dayofweek = t.dayofweek AND q.month = t.month AND (q.hour - 1) // 3 = (t.hour - 1) // 3
    GROUP BY query_id
), visits AS MATERIALIZED (
    SELECT q.*, t.hour AS slot_hour, t.dayofweek AS slot_dayofweek, t.month AS slot_month
    FROM (SELECT queries.*, coalesce(reach, 'infinity') AS reach FROM queries LEFT JOIN limits USING (query_id)) q
    JOIN (SELECT DISTINCT hour, dayofweek, month, z_hour, z_dayofweek, z_month FROM train) t
      ON (q.z_hour - t.z_hour) * (q.z_hour - t.z_hour)
               + (q.z_dayofweek - t.z_dayofweek) * (q.z_dayofweek - t.z_dayofweek)
               + (q.z_month - t.z_month) * (q.z_month - t.z_month) <= reach
), candidates AS (
    SELECT query_id, t.place,
           (q.z_zone_id - t.z_zone_id) * (q.z_zone_id - t.z_zone_id)
               + (q.z_temperature - t.z_temperature) * (q.z_temperature - t.z_temperature)
               + (q.z_hour - t.z_hour) * (q.z_hour - t.z_hour)
               + (q.z_dayofweek - t.z_dayofweek) * (q.z_dayofweek - t.z_dayofweek)
               + (q.z_month - t.z_month) * (q.z_month - t.z_month) AS squared
    FROM visits q JOIN train t ON slot_hour = t.hour AND slot_dayofweek = t.dayofweek AND slot_month = t.month
    WHERE squared <= reach
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY floor(squared * 1e9 + 0.5), place))::INT AS nth
    FROM candidates QUALIFY nth <= 10
)
SELECT query_id, nth AS neighbour_rank, zone_id, year, month, day, hour, load, sqrt(squared) AS distance
FROM ranked JOIN train USING (place)
