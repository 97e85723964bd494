SELECT * REPLACE (strip(name) AS name, strip(position) AS position, strip(country_of_birth) AS country_of_birth,
                  strip(country_of_citizenship) AS country_of_citizenship, strip(date_of_birth) AS date_of_birth,
                  strip(foot) AS foot, strip(current_club_name) AS current_club_name,
                  strip(current_club_domestic_competition_id) AS current_club_domestic_competition_id)
FROM players
