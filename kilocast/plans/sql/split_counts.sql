SELECT name AS split, count(load) AS n_rows, count(DISTINCT zone_id) AS n_zones, avg(load) AS mean_load
FROM (VALUES ('train'), ('val'), ('test'), ('total')) names(name)
LEFT JOIN ordered_split ON name IN (split, 'total')
GROUP BY name
