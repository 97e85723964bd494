SELECT r.file_path, r.table_name, r.line, h.fields AS header, r.fields, len(r.fields) > len(h.fields) AS is_rejected,
       map(h.fields, list_resize(r.fields, len(h.fields))) AS cell
FROM @delivered_lines r
JOIN @delivered_lines h ON h.file_path = r.file_path AND h.line = 1 AND r.line > 1
