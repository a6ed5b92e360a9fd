SELECT r.*,
       (zone_id - s.zone_id_mean) / s.zone_id_deviation AS z_zone_id,
       (temperature - s.temperature_mean) / s.temperature_deviation AS z_temperature,
       (hour - s.hour_mean) / s.hour_deviation AS z_hour,
       (dayofweek - s.dayofweek_mean) / s.dayofweek_deviation AS z_dayofweek,
       (month - s.month_mean) / s.month_deviation AS z_month
FROM ordered_split r CROSS JOIN train_statistics s
