"""Reference SQL (DuckDB dialect) stating what some queries return, over the
landed tables registered as views under their own names. Tests compare the
Spark queries with these."""

from __future__ import annotations

# Valid document lines: one row per (file, line_no), one trailing CR dropped,
# trailing tabs dropped, at least two tab fields and a signed 64-bit id.
_VALID_DOCS = r"""
WITH lines AS (
  SELECT DISTINCT ON (file, line_no) file, line_no, line FROM doc_lines
), cleaned AS (
  SELECT file, line_no, line,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), chr(9)) AS f
  FROM lines
), docs AS (
  SELECT file, line_no, TRY_CAST(f[1] AS BIGINT) AS doc_id, f[2] AS text
  FROM cleaned
  WHERE line IS NOT NULL AND len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
)
"""

_TOKENS = r"""
, toks AS (
  SELECT file, line_no, doc_id,
         CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS w
  FROM docs
)
"""

SCAN_DOCUMENTS_SQL = _VALID_DOCS + "SELECT file, line_no, doc_id, text FROM docs"

DOCUMENT_FREQUENCY_SQL = (
    _VALID_DOCS
    + _TOKENS
    + """
SELECT term, count(*)::BIGINT AS df FROM (
  SELECT DISTINCT file, line_no, unnest(w) AS term FROM toks
) GROUP BY term
"""
)

TERM_FREQUENCY_SQL = (
    _VALID_DOCS
    + _TOKENS
    + """
, counts AS (
  SELECT file, line_no, doc_id, term, count(*) AS n FROM (
    SELECT file, line_no, doc_id, unnest(w) AS term FROM toks
  ) GROUP BY ALL
)
SELECT term, doc_id, file, line_no,
       0.5::DOUBLE + 0.5::DOUBLE * n / max(n) OVER (PARTITION BY file, line_no) AS tf
FROM counts
"""
)

WORD_COUNT_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (file, line_no) regexp_replace(value, '\r$', '') AS value FROM text_lines
), toks AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS w
  FROM lines WHERE value IS NOT NULL
)
SELECT term, count(*)::BIGINT AS n FROM (SELECT unnest(w) AS term FROM toks) GROUP BY term
"""

DOC_LINE_REJECTS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (file, line_no) file, line_no, line FROM doc_lines
), cleaned AS (
  SELECT file, line_no, line,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), chr(9)) AS f
  FROM lines
)
SELECT file, line_no, line,
       CASE WHEN line IS NULL THEN 'null'
            WHEN len(f) < 2 THEN 'no_text_field'
            ELSE 'bad_id' END AS reason
FROM cleaned
WHERE line IS NULL OR len(f) < 2 OR NOT regexp_full_match(f[1], '[+-]?[0-9]+')
   OR TRY_CAST(f[1] AS BIGINT) IS NULL
"""

SET_SIZES_SQL = """
SELECT set_id,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE element IS NULL)::BIGINT AS n_null,
       count(DISTINCT element)::BIGINT AS n_elements,
       count(DISTINCT element) FILTER (WHERE element BETWEEN 0 AND 999)::BIGINT AS n_popular
FROM set_members GROUP BY set_id
"""

TOP_WORDS_SQL = (
    "SELECT row_number() OVER (ORDER BY n DESC, term)::BIGINT AS rank, term, n FROM ("
    + WORD_COUNT_SQL
    + ") ORDER BY n DESC, term LIMIT 20"
)

REPEATED_LOADS_SQL = """
SELECT * FROM (
  SELECT 'doc_lines' AS table_name, file, line_no, count(*)::BIGINT AS n_rows,
         count(DISTINCT (file, line_no, line, landed_at))::BIGINT AS n_versions
  FROM doc_lines GROUP BY file, line_no
  UNION ALL
  SELECT 'text_lines', file, line_no, count(*)::BIGINT, count(DISTINCT (file, line_no, value))::BIGINT
  FROM text_lines GROUP BY file, line_no
  UNION ALL
  SELECT 'tf_lines', file, line_no, count(*)::BIGINT, count(DISTINCT (file, line_no, line))::BIGINT
  FROM tf_lines GROUP BY file, line_no
  UNION ALL
  SELECT 'idf_lines', file, line_no, count(*)::BIGINT, count(DISTINCT (file, line_no, line))::BIGINT
  FROM idf_lines GROUP BY file, line_no
) WHERE n_rows > 1
"""

MATRIX_TO_SETS_SQL = """
SELECT DISTINCT set_id, element FROM (
  UNPIVOT (SELECT DISTINCT * FROM char_matrix) ON s1, s2, s3, s4, s5, s6, s7, s8 INTO NAME set_id VALUE v
) WHERE v = 1
"""

LSH_CONFIG_REJECTS_SQL = """
SELECT config_id, r, b,
       CASE WHEN r IS NULL OR b IS NULL THEN 'null'
            WHEN r < 1 OR b < 1 THEN 'not_positive'
            ELSE 'too_many_functions' END AS reason
FROM lsh_configs
WHERE r IS NULL OR b IS NULL OR r < 1 OR b < 1 OR r * b > (SELECT count(*) FROM hash_family)
"""

MATRIX_BAD_CELLS_SQL = """
SELECT element, set_id, v::INTEGER AS value
FROM (SELECT DISTINCT * FROM char_matrix)
UNPIVOT INCLUDE NULLS (v FOR set_id IN (s1, s2, s3, s4, s5, s6, s7, s8))
WHERE v IS NULL OR v NOT IN (0, 1)
"""

# A decimal number with optional sign, fraction, exponent and surrounding spaces.
_NUMBER = r"' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

SCAN_TF_SCORES_SQL = (
    r"""
WITH lines AS (
  SELECT DISTINCT ON (file, line_no) file, line_no, line FROM tf_lines
), f AS (
  SELECT file, line_no,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), chr(9)) AS f
  FROM lines
)
SELECT file, line_no, f[1] AS term, TRY_CAST(f[2] AS BIGINT) AS doc_id, TRY_CAST(trim(f[3]) AS DOUBLE) AS tf
FROM f
WHERE len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], """
    + _NUMBER
    + ")"
)

SCAN_IDF_SCORES_SQL = (
    r"""
WITH f AS (
  SELECT file, line_no,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '\t+$', ''), chr(9)) AS f
  FROM idf_lines
)
SELECT file, line_no, f[1] AS term, TRY_CAST(trim(f[2]) AS DOUBLE) AS idf
FROM f
WHERE len(f) >= 2 AND regexp_full_match(f[2], """
    + _NUMBER
    + ")"
)

TOP_DOCS_PER_TERM_SQL = (
    "SELECT term, rank, doc_id, file, line_no, tf FROM ("
    "SELECT *, row_number() OVER (PARTITION BY term ORDER BY tf DESC, doc_id, file, line_no)::BIGINT AS rank FROM ("
    + SCAN_TF_SCORES_SQL
    + ")) WHERE rank <= 10"
)

TFIDF_JOIN_SQL = (
    "SELECT t.file, t.line_no, t.term, t.doc_id, t.tf, coalesce(i.idf, 0.0) AS idf,"
    " t.tf * coalesce(i.idf, 0.0) AS tfidf FROM ("
    + SCAN_TF_SCORES_SQL
    + ") t LEFT JOIN (SELECT term, max(idf) AS idf FROM ("
    + SCAN_IDF_SCORES_SQL
    + ") GROUP BY term) i ON t.term = i.term"
)

IDF_CONFLICTS_SQL = (
    "SELECT term, count(*)::BIGINT AS n_lines, count(DISTINCT idf)::BIGINT AS n_values, min(idf) AS min_idf,"
    " max(idf) AS max_idf, max(idf) AS used_idf FROM ("
    + SCAN_IDF_SCORES_SQL
    + ") GROUP BY term HAVING count(*) >= 2"
)

TF_TERMS_WITHOUT_IDF_SQL = (
    "SELECT term, count(*)::BIGINT AS n_tf_lines, count(DISTINCT doc_id)::BIGINT AS n_docs FROM ("
    + SCAN_TF_SCORES_SQL
    + ") t WHERE NOT EXISTS (SELECT 1 FROM ("
    + SCAN_IDF_SCORES_SQL
    + ") i WHERE i.term = t.term) GROUP BY term"
)

TF_OUT_OF_RANGE_SQL = (
    "SELECT file, line_no, term, doc_id, tf FROM ("
    + SCAN_TF_SCORES_SQL
    + ") WHERE tf <= 0.5 OR tf > 1.0 OR NOT isfinite(tf)"
)

UNION_SCORES_SQL = (
    "SELECT term, 'TF' AS kind, doc_id, tf AS score, file, line_no FROM ("
    + SCAN_TF_SCORES_SQL
    + ") UNION ALL SELECT term, 'IDF', NULL::BIGINT, idf, file, line_no FROM ("
    + SCAN_IDF_SCORES_SQL
    + ")"
)

ORACLE_SQL = {
    "tf_terms_without_idf": TF_TERMS_WITHOUT_IDF_SQL,
    "tf_out_of_range": TF_OUT_OF_RANGE_SQL,
    "union_scores": UNION_SCORES_SQL,
    "top_docs_per_term": TOP_DOCS_PER_TERM_SQL,
    "tfidf_join": TFIDF_JOIN_SQL,
    "idf_conflicts": IDF_CONFLICTS_SQL,
    "scan_tf_scores": SCAN_TF_SCORES_SQL,
    "scan_idf_scores": SCAN_IDF_SCORES_SQL,
    "lsh_config_rejects": LSH_CONFIG_REJECTS_SQL,
    "matrix_bad_cells": MATRIX_BAD_CELLS_SQL,
    "top_words": TOP_WORDS_SQL,
    "repeated_loads": REPEATED_LOADS_SQL,
    "matrix_to_sets": MATRIX_TO_SETS_SQL,
    "doc_line_rejects": DOC_LINE_REJECTS_SQL,
    "set_sizes": SET_SIZES_SQL,
    "scan_documents_tsv": SCAN_DOCUMENTS_SQL,
    "document_frequency": DOCUMENT_FREQUENCY_SQL,
    "term_frequency_job": TERM_FREQUENCY_SQL,
    "word_count_job": WORD_COUNT_SQL,
}
