SELECT l.file_id, l.line_no, CAST(c.n_fields AS INTEGER) AS expected,
       CAST(len(string_split(l.line, chr(9))) AS INTEGER) AS found
FROM feed_lines l JOIN cat c USING (file_id)
WHERE l.line_no > 1 AND l.line <> '' AND len(string_split(l.line, chr(9))) <> c.n_fields
