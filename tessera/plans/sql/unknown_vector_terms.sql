-- Vector term ids the dictionary does not define, with entry and document counts.
WITH vf AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM vector_lines
), terms AS (
  SELECT f[1] AS doc_id, split_part(unnest(f[2:]), ':', 1) AS term_id FROM vf WHERE len(f) >= 2
), sf AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM stem_lines
), known AS (
  SELECT DISTINCT f[2] AS term_id FROM sf WHERE len(f) >= 2
)
SELECT term_id, count(*) AS n_entries, count(DISTINCT doc_id) AS n_docs
FROM terms WHERE term_id NOT IN (SELECT term_id FROM known)
GROUP BY 1
