SELECT * FROM games
EXCEPT ALL
SELECT * FROM games WHERE COLUMNS(*) IS NULL
