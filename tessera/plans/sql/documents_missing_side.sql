-- Documents with categories but no vector, or a vector but no category.
WITH tf AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM topic_lines
), c AS (
  SELECT DISTINCT f[2] AS doc_id FROM tf WHERE len(f) >= 2
), vf AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM vector_lines
), v AS (
  SELECT DISTINCT f[1] AS doc_id FROM vf WHERE len(f) >= 1
)
SELECT coalesce(c.doc_id, v.doc_id) AS doc_id,
  CASE WHEN v.doc_id IS NULL THEN 'no_vector' ELSE 'no_category' END AS side
FROM c FULL OUTER JOIN v ON c.doc_id = v.doc_id
WHERE c.doc_id IS NULL OR v.doc_id IS NULL
