WITH people AS (SELECT DISTINCT * FROM players), labels AS (
    SELECT 'position' AS column_name, strip(position) AS label, standard_position(position) AS normalized FROM people
    UNION ALL
    SELECT 'country_of_birth', strip(country_of_birth), country_code(country_of_birth) FROM people
    UNION ALL
    SELECT 'country_of_citizenship', strip(country_of_citizenship), country_code(country_of_citizenship) FROM people
)
SELECT *, coalesce(CASE WHEN column_name = 'position' THEN normalized <> 'Unknown' OR label = 'Missing'
                        ELSE normalized <> label END, false) AS is_mapped,
       count(*) AS row_count
FROM labels
GROUP BY ALL
