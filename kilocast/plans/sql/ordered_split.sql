WITH ordered AS (
    SELECT *, row_number() OVER (
               ORDER BY md5(concat_ws('|', 42, zone_id, year, month, day, hour)), zone_id, year, month, day, hour
           ) AS place,
           count(*) OVER () AS n, (3 * n + 9) // 10 AS held
    FROM feature_table
)
SELECT * EXCLUDE (n, held),
       CASE WHEN place <= n - held THEN 'train' WHEN place <= n - (held + 1) // 2 THEN 'val' ELSE 'test' END AS split
FROM ordered
