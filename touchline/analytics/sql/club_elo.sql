WITH RECURSIVE sides AS MATERIALIZED (
    SELECT club_id, opponent_id, date_trunc('month', date)::DATE AS month_start,
           dense_rank() OVER (ORDER BY month_start) AS period, (sign(goals_for - goals_against) + 1) / 2 AS score
    FROM @match_sides
), ratings (period, club_id, rating) AS (
    SELECT DISTINCT 0::BIGINT, club_id, 1500::DOUBLE FROM sides
    UNION ALL
    SELECT own.period + 1, own.club_id,
           own.rating + 20 * coalesce(sum(score - 1 / (1 + pow(10, (other.rating - own.rating) / 400))), 0)
    FROM ratings own
    LEFT JOIN sides s ON s.club_id = own.club_id AND s.period = own.period + 1
    LEFT JOIN ratings other ON other.club_id = s.opponent_id
    WHERE own.period < (SELECT max(period) FROM sides)
    GROUP BY own.period, own.club_id, own.rating
)
SELECT club_id, month_start, count(*) AS matches, rating FROM sides JOIN ratings USING (period, club_id) GROUP BY ALL
