WITH facts AS @fact_games, sides AS (
    SELECT game_id, season_year, 'home' AS side, home_club_id AS club_id,
           home_club_goals AS scored, away_club_goals AS conceded
    FROM facts
    UNION ALL
    SELECT game_id, season_year, 'away', away_club_id, away_club_goals, home_club_goals FROM facts
)
SELECT club_id, season_year, side, count(game_id) AS matches_played, sum(scored)::BIGINT AS goals_scored,
       count(*) FILTER (scored > conceded) AS wins, count(*) FILTER (scored < conceded) AS losses,
       count(*) FILTER (scored = conceded) AS draws
FROM sides
WHERE club_id IS NOT NULL AND season_year IS NOT NULL
GROUP BY ALL
