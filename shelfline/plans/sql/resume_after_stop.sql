-- A resumed refresh ends with the gate rows of an uninterrupted one.
SELECT * FROM full_refresh
