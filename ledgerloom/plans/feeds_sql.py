"""Expected-result SQL (DuckDB dialect) stating what the feed jobs return."""

_FILES = r"""
l AS (SELECT DISTINCT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM feed_lines),
ne AS (SELECT * FROM l WHERE line <> ''),
st AS (SELECT file_name, count(*) AS n, arg_max(line, line_no) AS last FROM ne GROUP BY file_name),
rec AS (SELECT DISTINCT file_name FROM feed_lines),
c AS (SELECT * FROM feed_controls
      QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_ts DESC) = 1),
f AS (SELECT coalesce(rec.file_name, c.file_name) AS file_name, rec.file_name IS NOT NULL AS got,
             c.file_name IS NOT NULL AS has_control, coalesce(st.n, 0) AS n, st.last,
             coalesce(c.header_count, 1) AS hc, coalesce(c.trailer_count, 1) AS tc,
             coalesce(c.count_adjust, 0) AS adj, c.declared_count
      FROM rec LEFT JOIN st ON st.file_name = rec.file_name
      FULL OUTER JOIN c ON c.file_name = rec.file_name),
g AS (SELECT *, CASE WHEN got THEN greatest(n - hc - tc, 0) END AS body_count,
             CASE WHEN regexp_full_match(last, 'TRL\|?[0-9]+')
                  THEN TRY_CAST(regexp_extract(last, 'TRL\|?([0-9]+)', 1) AS BIGINT) END AS trailer_value
      FROM f),
v AS (SELECT file_name, has_control, body_count, trailer_value,
             coalesce(declared_count, trailer_value) AS expected,
             CASE WHEN NOT got THEN 'MISSING_FILE'
                  WHEN coalesce(declared_count, trailer_value) IS NULL THEN 'NO_COUNT'
                  WHEN body_count + adj = coalesce(declared_count, trailer_value) THEN 'OK'
                  ELSE 'COUNT_MISMATCH' END AS status, hc, tc
      FROM g)
"""

FEED_FILE_VALIDATION_SQL = "WITH " + _FILES + """
SELECT file_name, has_control, body_count, trailer_value, expected, status FROM v
"""

_BODY = _FILES + """,
r AS (SELECT ne.*, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS rn,
             count(*) OVER (PARTITION BY file_name) AS cnt FROM ne),
body AS (SELECT r.file_name, r.line_no, r.line FROM r JOIN v ON v.file_name = r.file_name
         WHERE v.status = 'OK' AND r.rn > v.hc AND r.rn <= r.cnt - v.tc)
"""

DELIMITED_FEED_LANDING_SQL = "WITH " + _BODY + r""",
s AS (SELECT file_name, line_no, string_split(line, '|') AS f FROM body
      WHERE split_part(file_name, '_', 2) IN ('TRAN', 'FXRT')),
t AS (SELECT file_name, line_no, split_part(file_name, '_', 3) AS bus_date, f[1] AS acct_key,
             CASE WHEN regexp_full_match(f[2], '[0-9]{8}') THEN CAST(try_strptime(f[2], '%Y%m%d') AS DATE) END AS txn_date,
             f[3] AS ref, f[4] AS txn_type,
             CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f[5] AS DECIMAL(18, 2)) END AS amount,
             nullif(f[6], '') AS ccy, f[7] AS narrative, len(f) AS nf FROM s)
SELECT file_name, line_no, bus_date, acct_key, txn_date, ref, txn_type, amount, ccy, narrative
FROM t WHERE nf = 7 AND txn_date IS NOT NULL AND amount IS NOT NULL
"""

FIXED_WIDTH_FEED_LANDING_SQL = "WITH " + _BODY + r""",
t AS (SELECT file_name, line_no, split_part(file_name, '_', 3) AS bus_date, line,
             rtrim(substr(line, 1, 13), ' ') AS acct_key,
             CASE WHEN regexp_full_match(substr(line, 14, 8), '[0-9]{8}')
                  THEN CAST(try_strptime(substr(line, 14, 8), '%Y%m%d') AS DATE) END AS posn_dt,
             replace(substr(line, 22, 12), ' ', '') AS q, replace(substr(line, 34, 15), ' ', '') AS m,
             substr(line, 49, 3) AS ccy
      FROM body WHERE split_part(file_name, '_', 2) = 'POSN')
SELECT file_name, line_no, bus_date, acct_key, posn_dt,
       TRY_CAST(q AS BIGINT) AS qty, TRY_CAST(m AS BIGINT) AS mkt_val_cents, ccy
FROM t WHERE length(line) = 51 AND posn_dt IS NOT NULL
  AND regexp_full_match(q, '[+-]?[0-9]+') AND regexp_full_match(m, '[+-]?[0-9]+')
  AND TRY_CAST(q AS BIGINT) IS NOT NULL AND TRY_CAST(m AS BIGINT) IS NOT NULL
"""

FEED_CONTROL_RECONCILIATION_SQL = """
WITH a AS (SELECT file_name, pp_code, bus_date FROM feed_controls
           QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_ts DESC) = 1),
r AS (SELECT DISTINCT file_name, split_part(file_name, '_', 1) AS pp_code,
             split_part(file_name, '_', 3) AS bus_date FROM feed_lines),
ag AS (SELECT a.pp_code, a.bus_date, count(*) AS n_expected,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.file_name = a.file_name)) AS n_missing
       FROM a GROUP BY 1, 2),
rg AS (SELECT r.pp_code, r.bus_date, count(*) AS n_received,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.file_name = r.file_name)) AS n_unexpected
       FROM r GROUP BY 1, 2)
SELECT coalesce(ag.pp_code, rg.pp_code) AS pp_code, coalesce(ag.bus_date, rg.bus_date) AS bus_date,
       coalesce(n_expected, 0) AS n_expected, coalesce(n_received, 0) AS n_received,
       coalesce(n_missing, 0) AS n_missing, coalesce(n_unexpected, 0) AS n_unexpected
FROM ag FULL OUTER JOIN rg ON ag.pp_code IS NOT DISTINCT FROM rg.pp_code
                          AND ag.bus_date IS NOT DISTINCT FROM rg.bus_date
"""

FEED_QUARANTINE_REPORT_SQL = "WITH " + _BODY + r""",
d AS (SELECT file_name, string_split(line, '|') AS f FROM body WHERE split_part(file_name, '_', 2) IN ('TRAN', 'FXRT')),
dr AS (SELECT file_name, CASE WHEN len(f) <> 7 THEN 'FIELD_COUNT'
                             WHEN NOT regexp_full_match(f[2], '[0-9]{8}') OR try_strptime(f[2], '%Y%m%d') IS NULL THEN 'BAD_DATE'
                             WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]{1,2})?')
                                  OR TRY_CAST(f[5] AS DECIMAL(18, 2)) IS NULL THEN 'BAD_AMOUNT' END AS reason FROM d),
x AS (SELECT file_name, line, replace(substr(line, 22, 12), ' ', '') AS q, replace(substr(line, 34, 15), ' ', '') AS m
      FROM body WHERE split_part(file_name, '_', 2) = 'POSN'),
xr AS (SELECT file_name, CASE WHEN length(line) <> 51 THEN 'LENGTH'
                             WHEN NOT regexp_full_match(substr(line, 14, 8), '[0-9]{8}')
                                  OR try_strptime(substr(line, 14, 8), '%Y%m%d') IS NULL THEN 'BAD_DATE'
                             WHEN NOT regexp_full_match(q, '[+-]?[0-9]+') OR NOT regexp_full_match(m, '[+-]?[0-9]+')
                                  OR TRY_CAST(q AS BIGINT) IS NULL OR TRY_CAST(m AS BIGINT) IS NULL THEN 'BAD_NUMBER' END AS reason
       FROM x)
SELECT file_name, split_part(file_name, '_', 2) AS feed_code, reason, count(*) AS n_lines
FROM (SELECT * FROM dr UNION ALL SELECT * FROM xr) WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""

# Lists every number of a series and keeps those that no valid file holds.
FEED_RESEND_REQUEST_SQL = """
WITH val AS (""" + FEED_FILE_VALIDATION_SQL + """),
h AS (SELECT file_name, regexp_replace(arg_min(line, line_no), '\\r\\z', '') AS header FROM feed_lines GROUP BY 1),
f AS (SELECT h.file_name, left(split_part(h.file_name, '_', 4), 3) AS series, right(header, 6)::BIGINT AS no, status = 'OK' AS ok
      FROM h JOIN val ON val.file_name = h.file_name
      WHERE regexp_full_match(header, 'HDR.*[0-9]{6}', 's') AND len(string_split(h.file_name, '_')) >= 4),
a AS (SELECT series, unnest(range(min(no), max(no) + 1)) AS no FROM f GROUP BY series),
m AS (SELECT *, no - row_number() OVER (PARTITION BY series ORDER BY no) AS run FROM a
      WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.series = a.series AND f.no = a.no AND ok))
SELECT series, min(no) AS first_no, max(no) AS last_no, count(*) AS n_missing,
       (SELECT count(*) FROM f WHERE f.series = m.series AND f.no BETWEEN min(m.no) AND max(m.no)) AS n_rejected
FROM m GROUP BY series, run
"""
