SELECT request_id AS query_id, *, CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS date,
       isodow(date) - 1 AS dayofweek
FROM forecast_requests
WHERE zone_id IS NOT NULL AND date IS NOT NULL AND hour BETWEEN 1 AND 24 AND isfinite(temperature)
