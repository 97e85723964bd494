WITH copies (table_name, column_name, subject, key, value) AS (
    SELECT 'players', 'current_club_name', 'club', current_club_id::VARCHAR, current_club_name FROM players
    UNION ALL SELECT 'players', 'current_club_domestic_competition_id', 'league', current_club_id::VARCHAR,
                     current_club_domestic_competition_id FROM players
    UNION ALL SELECT 'player_valuations', 'current_club_name', 'club', current_club_id::VARCHAR, current_club_name
              FROM player_valuations
    UNION ALL SELECT 'appearances', 'player_current_club_id', 'last club', player_id::VARCHAR,
                     player_current_club_id::VARCHAR FROM appearances
    UNION ALL SELECT 'games', 'home_club_name', 'club', home_club_id::VARCHAR, home_club_name FROM games
    UNION ALL SELECT 'games', 'away_club_name', 'club', away_club_id::VARCHAR, away_club_name FROM games
    UNION ALL SELECT 'games', 'competition_type', 'competition', competition_id, competition_type FROM games
    UNION ALL SELECT 'appearances', 'player_name', 'player', player_id::VARCHAR, player_name FROM appearances
    UNION ALL SELECT 'appearances', 'competition_id', 'game', game_id::VARCHAR, competition_id FROM appearances
), originals (subject, key, value) AS (
    SELECT 'club', club_id::VARCHAR, name FROM clubs
    UNION ALL SELECT 'league', club_id::VARCHAR, domestic_competition_id FROM clubs
    UNION ALL SELECT 'last club', player_id::VARCHAR, current_club_id::VARCHAR FROM players
    UNION ALL SELECT 'competition', competition_id, type FROM competitions
    UNION ALL SELECT 'player', player_id::VARCHAR, name FROM players
    UNION ALL SELECT 'game', game_id::VARCHAR, competition_id FROM games
), compared AS (
    SELECT table_name, column_name, list_contains(accepted, strip(c.value)) AS agrees
    FROM copies c
    LEFT JOIN (SELECT subject, strip(key) AS id, list(strip(value)) AS accepted
               FROM originals WHERE value IS NOT NULL GROUP BY ALL) o ON o.subject = c.subject AND id = strip(c.key)
)
SELECT table_name, column_name, count(agrees) AS compared_rows, count(*) FILTER (NOT agrees) AS stale_rows
FROM compared
GROUP BY ALL
