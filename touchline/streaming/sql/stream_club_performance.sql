WITH standing AS (
    SELECT parse_day(date) AS day, home_club_id, away_club_id,
           coalesce(home_club_goals, 0) AS home, coalesce(away_club_goals, 0) AS away
    FROM (SELECT *, 1 AS delivery FROM games UNION ALL BY NAME SELECT *, 2 AS delivery FROM new_games)
    WHERE game_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY delivery DESC, day DESC NULLS LAST, home DESC, away DESC,
                               home_club_id DESC NULLS LAST, away_club_id DESC NULLS LAST) = 1
)
SELECT club::VARCHAR AS club_id, year(day)::INT AS season_year, count(*) AS matches_played,
       sum(scored)::BIGINT AS goals_scored, count(*) FILTER (scored > conceded) AS wins,
       count(*) FILTER (scored < conceded) AS losses, count(*) FILTER (scored = conceded) AS draws
FROM (SELECT day, home_club_id AS club, home AS scored, away AS conceded FROM standing
      UNION ALL SELECT day, away_club_id, away, home FROM standing)
WHERE club IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
