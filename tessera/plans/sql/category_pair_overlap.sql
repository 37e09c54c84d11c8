-- Jaccard index of the document sets of every pair of co-occurring categories.
WITH tf AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM topic_lines
), cats AS (
  SELECT DISTINCT f[2] AS doc_id, f[1] AS category FROM tf WHERE len(f) >= 2
), n AS (
  SELECT category, count(*) AS n FROM cats GROUP BY 1
), both_ AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_both
  FROM cats a JOIN cats b ON a.doc_id = b.doc_id AND a.category < b.category
  GROUP BY 1, 2
)
SELECT category_a, category_b, na.n AS n_a, nb.n AS n_b, n_both,
  CAST(n_both AS DOUBLE) / CAST(na.n + nb.n - n_both AS DOUBLE) AS jaccard
FROM both_ JOIN n na ON na.category = category_a JOIN n nb ON nb.category = category_b
