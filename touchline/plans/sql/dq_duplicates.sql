SELECT table_name, sum(copies) = count(*) AS passed, sum(copies - 1)::BIGINT AS duplicate_count,
       sum(copies - variants)::BIGINT AS exact_repeats, count(*) FILTER (variants > 1) AS conflicting_keys,
       sum(copies)::BIGINT AS total_rows
FROM (
    SELECT 'appearances', count(*), count(DISTINCT t) FROM appearances t GROUP BY game_id, player_id
    UNION ALL SELECT 'games', count(*), count(DISTINCT t) FROM games t GROUP BY date, home_club_id, away_club_id
    UNION ALL SELECT 'players', count(*), count(DISTINCT t) FROM players t GROUP BY player_id
    UNION ALL SELECT 'player_valuations', count(*), count(DISTINCT t) FROM player_valuations t GROUP BY player_id, date
) AS per_key (table_name, copies, variants)
GROUP BY ALL
