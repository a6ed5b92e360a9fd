-- using placed_deliveries = past_deliveries
SELECT * FROM station_map
