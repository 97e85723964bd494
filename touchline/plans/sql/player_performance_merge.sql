SELECT player_id::VARCHAR AS player_id, year(parse_day(date))::INT AS season_year,
       coalesce(sum(goals), 0)::BIGINT AS total_goals, coalesce(sum(assists), 0)::BIGINT AS total_assists,
       coalesce(sum(minutes_played), 0)::BIGINT AS total_minutes, count(appearance_id) AS matches_played
FROM (
    SELECT * FROM new_appearances
    UNION
    SELECT * FROM appearances a ANTI JOIN new_appearances n ON strip(a.appearance_id) = strip(n.appearance_id)
)
WHERE player_id IS NOT NULL AND parse_day(date) IS NOT NULL
GROUP BY ALL
