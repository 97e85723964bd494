WITH sides AS (
    SELECT game_id, club_id, max(goals) AS score, true AS listed
    FROM (SELECT game_id, home_club_id AS club_id, home_club_goals AS goals FROM games
          UNION ALL SELECT game_id, away_club_id, away_club_goals FROM games)
    GROUP BY ALL
), lineups AS (
    SELECT game_id, player_club_id AS club_id, sum(goals)::BIGINT AS goals, count(*) AS players
    FROM @distinct_appearances GROUP BY ALL
)
SELECT game_id, club_id, score, coalesce(goals, 0) AS player_goals, coalesce(players, 0) AS lineup_rows,
       CASE WHEN listed IS NULL THEN 'no_game' WHEN score IS NULL THEN 'no_score' WHEN players IS NULL THEN 'no_lineup'
            WHEN goals = score THEN 'matched' WHEN goals < score THEN 'under' ELSE 'over' END AS status
FROM sides FULL JOIN lineups USING (game_id, club_id)
WHERE game_id IS NOT NULL AND club_id IS NOT NULL
