SELECT split, count(*) AS n_rows,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(y_true) = max(y_true) THEN (max(abs(y_true - y_pred)) = 0)::DOUBLE
            ELSE 1 - avg((y_true - y_pred) ** 2) / var_pop(y_true) END AS r2
FROM (SELECT split, load AS y_true, y_pred FROM neighbour_queries JOIN neighbour_means USING (query_id))
GROUP BY split
