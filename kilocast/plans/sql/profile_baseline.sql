WITH predicted AS (
    SELECT split, load AS y_true,
           coalesce(avg(load) FILTER (split = 'train') OVER (PARTITION BY zone_id, hour),
                    avg(load) FILTER (split = 'train') OVER ()) AS y_pred
    FROM ordered_split
)
SELECT split, count(*) AS n_rows,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(y_true) = max(y_true) THEN (max(abs(y_true - y_pred)) = 0)::DOUBLE
            ELSE 1 - avg((y_true - y_pred) ** 2) / var_pop(y_true) END AS r2,
       avg(abs(y_true - y_pred)) AS mae
FROM predicted WHERE y_pred IS NOT NULL GROUP BY split
