-- Odd steps give the attacks and even steps the defences.
WITH RECURSIVE sides AS MATERIALIZED (
    SELECT *, avg(goals_for) OVER () AS mean FROM @match_sides WHERE goals_for >= 0 AND goals_against >= 0
), factors (step, club_id, matches, factor) AS (
    SELECT 0, club_id, count(*), 1::DOUBLE FROM sides GROUP BY club_id
    UNION ALL
    SELECT step + 1, s.club_id, count(*),
           (1 + sum(if(step % 2 = 0, goals_for, goals_against))) / (1 + sum(mean * factor))
    FROM sides s JOIN factors f ON f.club_id = s.opponent_id
    WHERE step < 40
    GROUP BY step, s.club_id
)
SELECT club_id, matches, max(factor) FILTER (step = 39) AS attack, max(factor) FILTER (step = 40) AS defence
FROM factors
GROUP BY ALL
