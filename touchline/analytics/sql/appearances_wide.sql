WITH joined AS (
    SELECT a.*, p.player_name, p.date_of_birth, c.club_name, k.competition_name, k.competition_type, g.lead,
           CASE player_club_id WHEN g.home THEN 'home' WHEN g.away THEN 'away' END AS side
    FROM @distinct_appearances a
    LEFT JOIN (SELECT player_id, min(strip(name)) AS player_name, min(parse_day(date_of_birth)) AS date_of_birth
               FROM players GROUP BY ALL) p USING (player_id)
    LEFT JOIN (SELECT club_id, min(strip(name)) AS club_name FROM clubs GROUP BY ALL) c ON club_id = player_club_id
    LEFT JOIN (SELECT competition_id, min(name) AS competition_name, min(type) AS competition_type
               FROM @dim_competitions GROUP BY ALL) k USING (competition_id)
    LEFT JOIN (SELECT game_id, min(home_club_id) AS home, min(away_club_id) AS away,
                      sign(min(home_club_goals) - min(away_club_goals)) AS lead
               FROM games GROUP BY ALL) g USING (game_id)
)
SELECT strip(appearance_id) AS appearance_id, game_id, player_id, date, goals, player_name, date_of_birth, club_name,
       competition_name, competition_type, side,
       CASE CASE side WHEN 'home' THEN lead WHEN 'away' THEN -lead END
           WHEN 1 THEN 'win' WHEN -1 THEN 'loss' WHEN 0 THEN 'draw' END AS result
FROM joined
