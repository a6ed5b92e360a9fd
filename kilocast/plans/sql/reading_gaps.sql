WITH steps AS (
    SELECT zone_id, date + INTERVAL (hour - 1) HOUR AS present,
           lag(present) OVER (PARTITION BY zone_id ORDER BY present) + INTERVAL 1 HOUR AS first_absent,
           present - INTERVAL 1 HOUR AS last_absent
    FROM clean_load
)
SELECT zone_id, first_absent::DATE AS start_date, hour(first_absent)::INT + 1 AS start_hour,
       last_absent::DATE AS end_date, hour(last_absent)::INT + 1 AS end_hour,
       date_diff('hour', first_absent, present) AS n_hours
FROM steps WHERE first_absent < present
