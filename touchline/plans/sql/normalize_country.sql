SELECT player_id, country_code(country_of_birth) AS country_of_birth,
       country_code(country_of_citizenship) AS country_of_citizenship
FROM players
