SELECT query_id, avg(load) AS y_pred, max(distance) AS radius FROM ten_nearest WHERE neighbour_rank <= 5 GROUP BY ALL
