SELECT DATE '2008-05-25' AS origin
