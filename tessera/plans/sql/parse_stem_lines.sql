-- Dictionary lines as (file, line_no, term_id, stem).
WITH t AS (
  SELECT file, line_no, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM stem_lines
)
SELECT file, line_no, f[2] AS term_id, f[1] AS stem FROM t WHERE len(f) >= 2
