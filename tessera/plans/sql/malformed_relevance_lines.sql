-- Lines of the three inputs that give no row, with the reason.
WITH t AS (
  SELECT 'topic' AS source, file, line_no, len(regexp_extract_all(line, '[^ \t\n\r\x0B\f]+')) AS n FROM topic_lines
  UNION ALL
  SELECT 'vector', file, line_no, len(regexp_extract_all(line, '[^ \t\n\r\x0B\f]+')) FROM vector_lines
  UNION ALL
  SELECT 'stem', file, line_no, len(regexp_extract_all(line, '[^ \t\n\r\x0B\f]+')) FROM stem_lines
)
SELECT source, file, line_no,
  CASE WHEN n = 0 THEN 'blank' WHEN source = 'vector' THEN 'no_terms' ELSE 'one_field' END AS reason
FROM t WHERE n < 2
