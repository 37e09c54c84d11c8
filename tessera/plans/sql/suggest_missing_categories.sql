-- Three categories for every document with terms but none, by the mean relevance of its terms.
WITH tf AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM topic_lines
), cats AS (
  SELECT DISTINCT f[2] AS doc_id, f[1] AS category FROM tf WHERE len(f) >= 2
), vf AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM vector_lines
), terms AS (
  SELECT DISTINCT doc_id, term_id FROM (
    SELECT f[1] AS doc_id, split_part(unnest(f[2:]), ':', 1) AS term_id FROM vf WHERE len(f) >= 2)
), n_term AS (
  SELECT term_id, count(*) AS n_term FROM terms GROUP BY 1
), n_cat AS (
  SELECT category, count(*) AS n_cat FROM cats GROUP BY 1
), both_ AS (
  SELECT term_id, category, count(*) AS n_both FROM terms JOIN cats USING (doc_id) GROUP BY 1, 2
), relevance AS (
  SELECT term_id, category, CAST(n_both AS DOUBLE) / CAST(n_term + n_cat - n_both AS DOUBLE) AS jaccard
  FROM both_ JOIN n_term USING (term_id) JOIN n_cat USING (category)
), unlabelled AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_terms FROM terms WHERE doc_id NOT IN (SELECT doc_id FROM cats)
), scored AS (
  SELECT doc_id, category, round(sum(jaccard) / any_value(n_terms), 9) AS score
  FROM unlabelled JOIN relevance USING (term_id) GROUP BY 1, 2
)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, category) AS INTEGER) AS rank, category, score
FROM scored WHERE score > 0 QUALIFY rank <= 3
