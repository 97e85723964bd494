WITH results AS (
    SELECT *, CASE sign(goals_for - goals_against) WHEN 1 THEN 'W' WHEN 0 THEN 'D' ELSE 'L' END AS letter
    FROM @match_sides
)
SELECT club_id, length(form) AS matches,
       list_max([length(run) FOR run IN regexp_split_to_array(form, '[DL]')]) AS longest_winning,
       list_max([length(run) FOR run IN regexp_split_to_array(form, 'L')]) AS longest_unbeaten,
       list_max([length(run) FOR run IN regexp_split_to_array(form, '[WD]')]) AS longest_losing,
       right(form, 5) AS recent_form
FROM (SELECT club_id, string_agg(letter, '' ORDER BY date, game_id, letter) AS form FROM results GROUP BY ALL)
