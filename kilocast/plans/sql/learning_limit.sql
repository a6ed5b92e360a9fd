-- Fences and stations are learned from the days before this one.
SELECT DATE 'infinity' AS origin
