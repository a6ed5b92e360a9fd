SELECT source, series_id, quantile_cont(reading, 0.25) AS q1, quantile_cont(reading, 0.75) AS q3,
       q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM series_hours
WHERE date < (SELECT origin FROM learning_limit)
GROUP BY source, series_id
