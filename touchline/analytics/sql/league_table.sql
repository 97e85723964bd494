WITH matches AS (
    SELECT * FROM (
        SELECT DISTINCT game_id, strip(competition_id) AS competition_id, season,
               home_club_id, away_club_id, home_club_goals, away_club_goals
        FROM games WHERE strip(competition_type) = 'domestic_league' AND home_club_id <> away_club_id
    ) WHERE COLUMNS(*) IS NOT NULL
), records AS (
    SELECT competition_id, season, club_id, count(*) AS played, count(*) FILTER (scored > conceded) AS wins,
           count(*) FILTER (scored = conceded) AS draws, count(*) FILTER (scored < conceded) AS losses,
           sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against
    FROM (SELECT *, home_club_id AS club_id, home_club_goals AS scored, away_club_goals AS conceded FROM matches
          UNION ALL SELECT *, away_club_id, away_club_goals, home_club_goals FROM matches)
    GROUP BY ALL
)
SELECT *, 3 * wins + draws AS points,
       (rank() OVER (PARTITION BY competition_id, season
                     ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC))::INT AS table_rank
FROM records
