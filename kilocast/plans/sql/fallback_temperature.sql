WITH lacking AS (
    SELECT * FROM clean_load
    SEMI JOIN best_stations USING (zone_id)
    ANTI JOIN modelling_table USING (zone_id, date, hour)
), offers AS (
    SELECT zone_id, date, hour, station_id, station_rank, temp
    FROM lacking JOIN ranked_stations USING (zone_id) JOIN clean_temperature USING (station_id, date, hour)
    QUALIFY row_number() OVER (PARTITION BY zone_id, date, hour ORDER BY station_rank) = 1
)
SELECT zone_id, year, month, day, hour, load, station_id, station_rank, temp AS temperature
FROM lacking LEFT JOIN offers USING (zone_id, date, hour)
