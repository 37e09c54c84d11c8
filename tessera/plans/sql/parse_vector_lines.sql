-- One row per term entry of a vector line, with the weight read as a number.
WITH t AS (
  SELECT file, line_no, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS f FROM vector_lines
), e AS (
  SELECT file, line_no, f, unnest(generate_series(1, len(f) - 1)) AS entry_no FROM t WHERE len(f) >= 2
), x AS (
  SELECT file, line_no, CAST(entry_no AS INTEGER) AS entry_no, f[1] AS doc_id, f[entry_no + 1] AS entry FROM e
)
SELECT file, line_no, entry_no, doc_id, split_part(entry, ':', 1) AS term_id,
  CASE WHEN strpos(entry, ':') > 0
        AND regexp_full_match(substr(entry, strpos(entry, ':') + 1), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(substr(entry, strpos(entry, ':') + 1) AS DOUBLE))
       THEN TRY_CAST(substr(entry, strpos(entry, ':') + 1) AS DOUBLE) END AS weight
FROM x
