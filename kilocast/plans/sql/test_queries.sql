SELECT place AS query_id, * FROM ordered_split WHERE split = 'test'
