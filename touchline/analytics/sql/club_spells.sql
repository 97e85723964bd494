WITH kept AS (
    SELECT player_id, current_club_id AS club_id, effective_date, end_date FROM player_history
    WHERE player_id IS NOT NULL AND (end_date IS NULL OR end_date > effective_date)
    QUALIFY row_number() OVER (PARTITION BY player_id, effective_date
                               ORDER BY end_date DESC NULLS FIRST, current_club_id DESC NULLS LAST) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY effective_date)
              - row_number() OVER (PARTITION BY player_id, club_id ORDER BY effective_date) AS island
    FROM kept
), spells AS (
    SELECT player_id, club_id, min(effective_date) AS from_date, last(end_date ORDER BY effective_date) AS to_date,
           count(*) AS versions
    FROM islands GROUP BY player_id, club_id, island
)
SELECT player_id, (row_number() OVER career)::INT AS spell, club_id, lag(club_id) OVER career AS previous_club_id,
       from_date, to_date, versions
FROM spells
WINDOW career AS (PARTITION BY player_id ORDER BY from_date)
