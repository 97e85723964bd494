WITH daily AS (
    SELECT player_id, date, sum(goals)::BIGINT AS goals, sum(minutes_played)::BIGINT AS minutes
    FROM @distinct_appearances WHERE player_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(goals) OVER (played ROWS 4 PRECEDING))::BIGINT AS goals_last5,
       (sum(minutes) OVER (played RANGE INTERVAL 27 DAY PRECEDING))::BIGINT AS minutes_28d,
       (date - lag(date) OVER played)::INT AS rest_days, (sum(goals) OVER played)::BIGINT AS career_goals
FROM daily
WINDOW played AS (PARTITION BY player_id ORDER BY date)
