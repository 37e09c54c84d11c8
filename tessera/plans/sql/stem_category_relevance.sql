-- Set-based Jaccard index of stems (term ids merged by stem) and categories.
WITH tf AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM topic_lines
), cats AS (
  SELECT DISTINCT f[2] AS doc_id, f[1] AS category FROM tf WHERE len(f) >= 2
), vf AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM vector_lines
), terms AS (
  SELECT f[1] AS doc_id, split_part(unnest(f[2:]), ':', 1) AS term_id FROM vf WHERE len(f) >= 2
), sf AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM stem_lines
), stems AS (
  SELECT f[2] AS term_id, f[1] AS stem FROM sf WHERE len(f) >= 2
), doc_stems AS (
  SELECT DISTINCT doc_id, stem FROM terms JOIN stems USING (term_id)
), n_stem AS (
  SELECT stem, count(*) AS n_stem FROM doc_stems GROUP BY 1
), n_cat AS (
  SELECT category, count(*) AS n_category FROM cats GROUP BY 1
), both_ AS (
  SELECT stem, category, count(*) AS n_both FROM doc_stems JOIN cats USING (doc_id) GROUP BY 1, 2
)
SELECT category, stem, n_stem, n_category, n_both,
  CAST(n_both AS DOUBLE) / CAST(n_stem + n_category - n_both AS DOUBLE) AS jaccard
FROM both_ JOIN n_stem USING (stem) JOIN n_cat USING (category)
