-- Term ids defined more than once, and stems shared by several term ids.
WITH sf AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM stem_lines
), stems AS (
  SELECT f[2] AS term_id, f[1] AS stem FROM sf WHERE len(f) >= 2
)
SELECT 'term_id' AS kind, term_id AS value, count(*) AS n_rows, list_sort(list_distinct(list(stem))) AS alternatives
FROM stems GROUP BY term_id HAVING count(*) >= 2
UNION ALL
SELECT 'stem', stem, count(*), list_sort(list_distinct(list(term_id)))
FROM stems GROUP BY stem HAVING count(DISTINCT term_id) >= 2
