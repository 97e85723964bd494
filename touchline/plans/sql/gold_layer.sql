SELECT table_name, season_year, count(*) AS row_count, coalesce(sum(measure), 0) AS total
FROM (
    SELECT 'player_performance' AS table_name, season_year, total_goals::DOUBLE AS measure FROM @player_performance
    UNION ALL
    SELECT 'club_performance', season_year, goals_scored FROM @club_performance
    UNION ALL
    SELECT 'player_valuation_trend', year(date)::INT, rolling_average FROM @valuation_trend
)
GROUP BY ALL
