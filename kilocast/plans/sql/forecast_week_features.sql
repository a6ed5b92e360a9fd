-- using placed_deliveries = deliveries_without_placeholders
SELECT * EXCLUDE (query_id) FROM forecast_week_queries
