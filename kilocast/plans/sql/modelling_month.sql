SELECT * FROM feature_table WHERE year = 2008 AND month = 6
