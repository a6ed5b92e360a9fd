-- using neighbour_queries = validation_queries
WITH trials AS (
    SELECT k, q.load AS y_true, avg(n.load) AS y_pred
    FROM neighbour_queries q JOIN ten_nearest n USING (query_id) JOIN range(1, 11) ks(k) ON neighbour_rank <= k
    GROUP BY k, query_id, q.load
), scores AS (
    SELECT k::INT AS k,
           CASE WHEN count(*) < 2 THEN NULL
                WHEN min(y_true) = max(y_true) THEN (max(abs(y_true - y_pred)) = 0)::DOUBLE
                ELSE 1 - avg((y_true - y_pred) ** 2) / var_pop(y_true) END AS r2_val,
           avg(abs(y_true - y_pred)) AS mae_val
    FROM trials GROUP BY k
)
SELECT *, row_number() OVER (ORDER BY round(r2_val, 10) DESC NULLS LAST, k) = 1 AS chosen FROM scores
