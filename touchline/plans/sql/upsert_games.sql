WITH delivered AS (
    SELECT game_id, parse_day(date) AS date, home_club_id, away_club_id, home_club_goals, away_club_goals, delivery
    FROM (SELECT *, 1 AS delivery FROM games UNION ALL BY NAME SELECT *, 2 AS delivery FROM new_games)
    WHERE game_id IS NOT NULL
), kept AS (
    SELECT *, (date, home_club_id, away_club_id, home_club_goals, away_club_goals) AS content FROM delivered
    QUALIFY row_number() OVER (PARTITION BY game_id, delivery ORDER BY date DESC NULLS LAST,
        home_club_goals DESC NULLS LAST, away_club_goals DESC NULLS LAST,
        home_club_id DESC NULLS LAST, away_club_id DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (delivery, content),
       CASE WHEN min(delivery) OVER game = 2 THEN 'inserted'
            WHEN count(DISTINCT content) OVER game = 2 THEN 'updated' ELSE 'unchanged' END AS action
FROM kept
WINDOW game AS (PARTITION BY game_id)
QUALIFY delivery = max(delivery) OVER game
