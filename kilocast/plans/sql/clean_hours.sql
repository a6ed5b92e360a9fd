SELECT series_hours.*
FROM series_hours JOIN series_fences USING (source, series_id)
WHERE reading BETWEEN low_fence AND high_fence
