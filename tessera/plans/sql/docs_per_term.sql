-- Vector entries per term id.
WITH t AS (
  SELECT regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM vector_lines
), e AS (
  SELECT unnest(f[2:]) AS entry FROM t WHERE len(f) >= 2
)
SELECT split_part(entry, ':', 1) AS term_id, count(*) AS n_term FROM e GROUP BY 1
