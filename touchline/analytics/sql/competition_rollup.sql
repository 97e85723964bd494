WITH described AS (
    SELECT competition_id, min(confederation) AS body, min(type) AS kind FROM @dim_competitions GROUP BY ALL
), played AS (
    SELECT *, coalesce(body, 'Unknown') AS confederation, coalesce(kind, 'Unknown') AS competition_type
    FROM @fact_games LEFT JOIN described USING (competition_id) WHERE date IS NOT NULL
)
SELECT (3 - bit_count(grouping(confederation, competition_type, season_year)))::INT AS depth,
       confederation, competition_type, season_year, count(*) AS game_count,
       sum(home_club_goals + away_club_goals)::BIGINT AS goals,
       avg((match_outcome = 'home_win')::INT) AS home_win_share, avg((isodow(date) >= 6)::INT) AS weekend_share
FROM played
GROUP BY ROLLUP (confederation, competition_type, season_year)
HAVING count(*) > 0
