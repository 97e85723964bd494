SELECT player_id, 90 * sum(goals) / sum(minutes_played) AS goals_per90,
       90 * sum(assists) / sum(minutes_played) AS assists_per90,
       90 * sum(yellow_cards) / sum(minutes_played) AS yellows_per90, avg(minutes_played) / 90 AS minutes_share
FROM @distinct_appearances
WHERE player_id IS NOT NULL AND minutes_played BETWEEN 1 AND 120
GROUP BY ALL
HAVING sum(minutes_played) >= 900
