WITH checked AS (
    SELECT appearance_id, game_id, player_id,
           player_id IS NOT NULL AND (player_id IN (SELECT player_id FROM players)) IS NOT true AS player1,
           game_id IS NOT NULL AND (game_id IN (SELECT game_id FROM games)) IS NOT true AS game1,
           player_id IS NOT NULL AND (player_id IN (SELECT player_id FROM players_day2)) IS NOT true AS player2,
           game_id IS NOT NULL AND (game_id IN (SELECT game_id FROM @append_rows)) IS NOT true AS game2
    FROM (SELECT DISTINCT * FROM appearances)
)
SELECT appearance_id, game_id, player_id,
       CASE WHEN player1 AND game1 THEN 'both' WHEN player1 THEN 'player' ELSE 'game' END AS held_for,
       CASE WHEN player2 AND game2 THEN 'both' WHEN player2 THEN 'player' WHEN game2 THEN 'game' END AS still_missing,
       NOT (player2 OR game2) AS released
FROM checked
WHERE player1 OR game1
