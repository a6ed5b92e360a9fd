SELECT * EXCLUDE (place) FROM ordered_split
