SELECT * FROM all_deliveries
WHERE series_id IS NOT NULL AND date IS NOT NULL AND (source = 'temp' OR date < DATE '2008-06-01')
