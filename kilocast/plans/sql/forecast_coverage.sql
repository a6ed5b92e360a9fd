WITH week AS (
    SELECT zone_id, 2008 AS year, 6 AS month, day, hour
    FROM (SELECT DISTINCT zone_id FROM hourly_load), range(1, 8) days(day), range(1, 25) hours(hour)
), outcomes AS (
    SELECT zone_id,
           CASE WHEN h.load IS NULL THEN 1 WHEN c.load IS NULL THEN 2 WHEN s.station_id IS NULL THEN 3
                WHEN m.load IS NULL THEN 4 ELSE 5 END AS outcome
    FROM week
    LEFT JOIN hourly_load h USING (zone_id, year, month, day, hour)
    LEFT JOIN clean_load c USING (zone_id, year, month, day, hour)
    LEFT JOIN best_stations s USING (zone_id)
    LEFT JOIN modelling_table m USING (zone_id, year, month, day, hour)
)
SELECT zone_id, count_if(outcome = 1)::INT AS n_no_load, count_if(outcome = 2)::INT AS n_fenced,
       count_if(outcome = 3)::INT AS n_no_station, count_if(outcome = 4)::INT AS n_no_temperature,
       count_if(outcome = 5)::INT AS n_forecast
FROM outcomes GROUP BY zone_id
