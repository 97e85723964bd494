SELECT * REPLACE (CASE WHEN NOT reopened THEN end_date END AS end_date, is_current OR reopened AS is_current)
FROM (SELECT *, (end_date > DATE '2025-12-31') IS true AS reopened FROM player_history)
WHERE effective_date <= DATE '2025-12-31'
