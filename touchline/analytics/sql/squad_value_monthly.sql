WITH usable AS (
    SELECT * FROM @dated_valuations WHERE market_value_in_eur IS NOT NULL
), months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS month_end
    FROM usable
), standing AS (
    SELECT * FROM months JOIN usable ON date BETWEEN month_end - 365 AND month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, player_id
                               ORDER BY date DESC, market_value_in_eur DESC, current_club_id DESC NULLS LAST) = 1
)
SELECT current_club_id AS club_id, month_end, count(*) AS player_count,
       sum(market_value_in_eur)::BIGINT AS total_value, max(market_value_in_eur) AS top_value
FROM standing
WHERE current_club_id IS NOT NULL
GROUP BY ALL
