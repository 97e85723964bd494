WITH totals AS (
    SELECT competition_id, year(date)::INT AS season_year, player_id, sum(goals)::BIGINT AS goals,
           sum(assists)::BIGINT AS assists, sum(minutes_played)::BIGINT AS minutes
    FROM @distinct_appearances
    WHERE competition_id IS NOT NULL AND player_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT competition_id, season_year,
       (row_number() OVER (PARTITION BY competition_id, season_year
                           ORDER BY goals DESC, assists DESC, minutes, player_id))::INT AS scorer_rank,
       player_id, name, goals, assists, minutes
FROM totals LEFT JOIN (SELECT player_id, min(strip(name)) AS name FROM players GROUP BY ALL) USING (player_id)
WHERE goals > 0
QUALIFY scorer_rank <= 10
