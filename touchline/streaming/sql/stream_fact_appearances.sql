WITH delivered AS (
    SELECT strip(appearance_id) AS appearance_id, game_id, player_id, parse_day(date) AS date,
           coalesce(goals, 0) AS goals, coalesce(assists, 0) AS assists,
           coalesce(minutes_played, 0) AS minutes_played, delivery
    FROM (SELECT *, 1 AS delivery FROM appearances UNION ALL SELECT *, 2 FROM new_appearances)
)
SELECT *, count(*) OVER (PARTITION BY appearance_id) AS times_seen
FROM delivered
WHERE appearance_id <> ''
QUALIFY row_number() OVER (PARTITION BY appearance_id ORDER BY delivery DESC, minutes_played DESC, goals DESC,
                           assists DESC, date DESC NULLS LAST, game_id DESC NULLS LAST, player_id DESC NULLS LAST) = 1
