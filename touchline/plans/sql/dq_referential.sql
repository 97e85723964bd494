WITH cells AS @source_cells, rules (table_name, column_name, parent, parent_key) AS (VALUES
    ('appearances', 'player_id', 'players', 'player_id'), ('player_valuations', 'player_id', 'players', 'player_id'),
    ('appearances', 'game_id', 'games', 'game_id'), ('appearances', 'player_club_id', 'clubs', 'club_id'),
    ('games', 'home_club_id', 'clubs', 'club_id'), ('games', 'away_club_id', 'clubs', 'club_id'),
    ('players', 'current_club_id', 'clubs', 'club_id'),
    ('appearances', 'competition_id', 'competitions', 'competition_id'),
    ('games', 'competition_id', 'competitions', 'competition_id'),
    ('clubs', 'domestic_competition_id', 'competitions', 'competition_id')
)
SELECT child.table_name, child.column_name, child.value AS orphan_key, count(*) AS child_rows
FROM cells child JOIN rules USING (table_name, column_name)
ANTI JOIN cells known ON known.table_name = parent AND known.column_name = parent_key AND known.value = child.value
WHERE child.value IS NOT NULL
GROUP BY ALL
