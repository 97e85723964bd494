SELECT * REPLACE (strip(competition_id) AS competition_id, strip(round) AS round, strip(date) AS date,
                  strip(home_club_name) AS home_club_name, strip(away_club_name) AS away_club_name,
                  strip(competition_type) AS competition_type, strip(stadium) AS stadium, strip(referee) AS referee)
FROM (SELECT DISTINCT * FROM @clean_drop_empty)
