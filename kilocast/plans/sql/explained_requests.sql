-- using neighbour_queries = request_queries
SELECT query_id AS request_id, neighbour_rank, zone_id, year, month, day, hour, load, distance, y_pred AS predicted_load
FROM ten_nearest JOIN neighbour_means USING (query_id) WHERE neighbour_rank <= 5
