-- using neighbour_queries = test_queries
SELECT zone_id, year, month, day, hour, load AS y_true, y_pred
FROM neighbour_queries JOIN neighbour_means USING (query_id)
