-- Matching (vector entry, assignment row) combinations per term and category.
WITH tf AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM topic_lines
), cats AS (
  SELECT f[2] AS doc_id, f[1] AS category FROM tf WHERE len(f) >= 2
), vf AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM vector_lines
), terms AS (
  SELECT f[1] AS doc_id, split_part(unnest(f[2:]), ':', 1) AS term_id FROM vf WHERE len(f) >= 2
)
SELECT term_id, category, count(*) AS n_both
FROM terms JOIN cats USING (doc_id)
GROUP BY 1, 2
