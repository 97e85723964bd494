WITH before AS (
    SELECT DISTINCT *, year(parse_day(date))::INT AS season_year FROM appearances
), after AS (
    SELECT * FROM before UNION SELECT *, 2026 FROM new_appearances WHERE year(parse_day(date)) = 2026
)
SELECT season_year,
       (SELECT count(*) FROM before b WHERE b.season_year IS NOT DISTINCT FROM a.season_year) AS rows_before,
       count(*) AS rows_after, coalesce(sum(goals), 0)::BIGINT AS total_goals, (season_year = 2026) IS true AS reloaded
FROM after a
GROUP BY season_year
