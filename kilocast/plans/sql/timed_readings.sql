SELECT DISTINCT *, CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS date,
       (isodow(date) - 1)::INT AS dayofweek
FROM load_feed
WHERE date IS NOT NULL AND hour BETWEEN 1 AND 24
