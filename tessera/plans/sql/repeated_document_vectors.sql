-- Documents whose vector occurs on two or more lines.
WITH vf AS (
  SELECT file, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM vector_lines
)
SELECT f[1] AS doc_id, count(*) AS n_lines, list_sort(list_distinct(list(file))) AS files,
  count(DISTINCT array_to_string(f, ' ')) = 1 AS identical
FROM vf WHERE len(f) >= 1
GROUP BY 1 HAVING count(*) >= 2
