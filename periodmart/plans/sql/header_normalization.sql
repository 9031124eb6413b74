SELECT file_id, CAST(pos AS INTEGER) AS position, raw_name,
       replace(regexp_replace(regexp_replace(raw_name, '^' || chr(65279), ''), '^\s+|\s+$', '', 'g'), ' ', '_') AS name,
       upper(replace(regexp_replace(regexp_replace(raw_name, '^' || chr(65279), ''), '^\s+|\s+$', '', 'g'), ' ', '_')) AS canonical
FROM (
  SELECT l.file_id, unnest(string_split(l.line, chr(9))) AS raw_name,
         generate_subscripts(string_split(l.line, chr(9)), 1) AS pos
  FROM feed_lines l SEMI JOIN feed_files f USING (file_id)
  WHERE l.line_no = 1
)
