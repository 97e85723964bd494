SELECT * REPLACE (nullif(appearance_id, '') AS appearance_id, nullif(date, '') AS date,
                  nullif(player_name, '') AS player_name, nullif(competition_id, '') AS competition_id)
FROM (SELECT * FROM appearances UNION ALL SELECT * FROM new_appearances)
