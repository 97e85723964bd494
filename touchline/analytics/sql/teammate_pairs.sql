WITH lineups AS (
    SELECT game_id, player_club_id, player_id, coalesce(max(goals), 0) AS goals FROM appearances GROUP BY ALL
)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS games_together,
       count(DISTINCT player_club_id) AS clubs_together, sum(a.goals + b.goals)::BIGINT AS combined_goals
FROM lineups a JOIN lineups b USING (game_id, player_club_id)
WHERE a.player_id < b.player_id
GROUP BY ALL
HAVING count(*) >= 10
