SELECT series_id AS zone_id, q1, q3, low_fence, high_fence FROM series_fences WHERE source = 'load'
