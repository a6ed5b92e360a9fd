-- using neighbour_queries = forecast_week_queries
-- using placed_deliveries = deliveries_without_placeholders
SELECT zone_id, year, month, day, hour, y_pred AS predicted_load
FROM neighbour_queries JOIN neighbour_means USING (query_id)
