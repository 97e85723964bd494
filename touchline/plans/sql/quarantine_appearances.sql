SELECT appearance_id, game_id, player_id, date, goals, minutes_played, concat_ws(',',
           CASE WHEN player_id IS NULL THEN 'null_player_id' END,
           CASE WHEN game_id IS NULL THEN 'null_game_id' END,
           CASE WHEN minutes_played < 0 THEN 'negative_minutes' END,
           CASE WHEN goals < 0 THEN 'negative_goals' END,
           CASE WHEN player_id IS NOT NULL AND (player_id IN (SELECT player_id FROM players)) IS NOT true
                THEN 'orphan_player' END,
           CASE WHEN count(*) OVER (PARTITION BY appearance_id) > 1 THEN 'duplicate_id' END) AS reasons
FROM (SELECT DISTINCT * FROM appearances)
QUALIFY reasons <> ''
