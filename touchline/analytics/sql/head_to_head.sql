SELECT club_id AS club_a, opponent_id AS club_b, count(*) AS meetings,
       count(*) FILTER (goals_for > goals_against) AS a_wins, count(*) FILTER (goals_for < goals_against) AS b_wins,
       count(*) FILTER (goals_for = goals_against) AS draws, sum(goals_for)::BIGINT AS a_goals,
       sum(goals_against)::BIGINT AS b_goals, min(date) AS first_date, max(date) AS last_date
FROM @match_sides
WHERE club_id < opponent_id
GROUP BY ALL
