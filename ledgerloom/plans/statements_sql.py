"""Expected-result SQL (DuckDB dialect) for statements, reading the XML text with regular expressions."""

_ACCTS = r"""
a AS (SELECT file_name, unnest(regexp_extract_all(xml,
        '<(?:[A-Za-z_][\w.-]*:)?acct\b[^>]*?(?:/>|>.*?</(?:[A-Za-z_][\w.-]*:)?acct>)')) AS el
      FROM statement_xml),
t AS (SELECT file_name, regexp_extract(el, '^<[^>]*\bid="([^"]*)"', 1) AS id,
             regexp_matches(el, '^<[^>]*\bid="') AS has_id,
             regexp_extract_all(el, '<(?:[A-Za-z_][\w.-]*:)?txn>([^<]*)</(?:[A-Za-z_][\w.-]*:)?txn>', 1) AS txns
      FROM a),
bad AS (SELECT DISTINCT file_name FROM t, unnest(txns) AS u(x) WHERE NOT regexp_full_match(x, '\s*[+-]?[0-9]+\s*')),
rows AS (SELECT t.file_name, CASE WHEN has_id THEN id END AS _id, x AS txn
         FROM t, unnest(txns) AS u(x) WHERE t.file_name NOT IN (SELECT file_name FROM bad))
"""

STATEMENT_XML_LOAD_SQL = "WITH " + _ACCTS + " SELECT file_name, _id, txn FROM rows"

STATEMENT_ACCOUNT_TOTALS_SQL = "WITH " + _ACCTS + """
SELECT _id AS acct_key, count(*) AS n_txn, sum(CAST(trim(txn) AS BIGINT)) AS total_cents FROM rows GROUP BY 1
"""
