WITH played AS (
    SELECT * FROM @distinct_appearances WHERE player_id IS NOT NULL AND date IS NOT NULL
), overall AS (
    SELECT player_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT game_id) AS game_count,
           count(DISTINCT player_club_id) AS club_count, sum(goals)::BIGINT AS goals,
           sum(minutes_played)::BIGINT AS minutes
    FROM played GROUP BY ALL
), best_years AS (
    SELECT player_id, year(date)::INT AS best_year FROM played GROUP BY player_id, best_year
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY sum(goals) DESC, best_year) = 1
), main_clubs AS (
    SELECT player_id, player_club_id FROM played WHERE player_club_id IS NOT NULL GROUP BY player_id, player_club_id
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY sum(minutes_played) DESC, player_club_id) = 1
)
SELECT overall.*, CASE WHEN minutes > 0 THEN 90 * goals / minutes END AS goals_per90, best_year,
       player_club_id AS main_club_id
FROM overall JOIN best_years USING (player_id) LEFT JOIN main_clubs USING (player_id)
