-- Assignment rows per category text.
WITH t AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM topic_lines
)
SELECT f[1] AS category, count(*) AS n_category FROM t WHERE len(f) >= 2 GROUP BY 1
