WITH RECURSIVE moves AS MATERIALIZED @transfers, nodes AS MATERIALIZED (
    SELECT club_id, count(*) FILTER (came) AS moves_in, count(*) FILTER (NOT came) AS moves_out, count(*) OVER () AS n
    FROM (SELECT to_club AS club_id, true AS came FROM moves UNION ALL SELECT from_club, false FROM moves)
    GROUP BY club_id
), scores (step, club_id, moves_in, moves_out, score) AS (
    SELECT 0, club_id, moves_in, moves_out, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, club_id, own.moves_in, own.moves_out,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(own.moves_out = 0, score, 0)) OVER () / n)
    FROM scores own JOIN nodes USING (club_id)
    LEFT JOIN (SELECT to_club, sum(score / moves_out) AS received FROM moves JOIN scores ON club_id = from_club
               GROUP BY to_club) ON to_club = club_id
    WHERE step < 20
)
SELECT club_id, moves_in, moves_out, score FROM scores WHERE step = 20
