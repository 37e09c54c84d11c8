-- Category assignment lines as (file, line_no, doc_id, category).
WITH t AS (
  SELECT file, line_no, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM topic_lines
)
SELECT file, line_no, f[2] AS doc_id, f[1] AS category FROM t WHERE len(f) >= 2
