-- using placed_deliveries = deliveries_without_placeholders
SELECT * FROM random_split
