WITH RECURSIVE pairings AS (
    SELECT * FROM (SELECT season, home_club_id AS a, away_club_id AS b FROM games) WHERE COLUMNS(*) IS NOT NULL
), links AS (
    SELECT season, a, b FROM pairings UNION SELECT season, b, a FROM pairings
), reached (season, club_id, other) AS (
    SELECT season, a, a FROM links
    UNION
    SELECT r.season, club_id, b FROM reached r JOIN links l ON l.season = r.season AND l.a = r.other
)
SELECT season, club_id, min(other) AS component_id, count(*) AS component_size FROM reached GROUP BY ALL
