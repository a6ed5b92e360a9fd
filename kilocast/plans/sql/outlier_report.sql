SELECT source, series_id, count(*) AS n_hours, count(*) - count(reading) AS n_missing, q1, q3, low_fence, high_fence,
       count(*) FILTER (reading < low_fence) AS n_low,
       count(*) FILTER (reading > high_fence) AS n_high,
       count(*) FILTER (reading BETWEEN low_fence AND high_fence) AS n_kept
FROM series_hours JOIN series_fences USING (source, series_id)
GROUP BY ALL
