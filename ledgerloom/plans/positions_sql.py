"""Expected-result SQL (DuckDB dialect) stating what the position jobs return.

Each constant runs over the tables registered as views under their names, and
the tests compare the Spark job with it.
"""

# Apply all changes: per key, upserts after the last delete, latest non-null value per cell.
EOD_POSITION_LOAD_SQL = """
WITH ch AS (SELECT DISTINCT * FROM position_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY seq, change_id) AS pos FROM ch),
d AS (SELECT rowkey, max(pos) FILTER (WHERE op = 'D') AS last_d,
             max(pos) FILTER (WHERE op = 'U') AS last_u FROM r GROUP BY rowkey),
u AS (SELECT r.rowkey,
             arg_max(r.status, r.pos) FILTER (WHERE r.status IS NOT NULL) AS status,
             arg_max(r.qty, r.pos) FILTER (WHERE r.qty IS NOT NULL) AS qty,
             arg_max(r.mkt_val_cents, r.pos) FILTER (WHERE r.mkt_val_cents IS NOT NULL) AS mkt_val_cents,
             arg_max(r.note, r.pos) FILTER (WHERE r.note IS NOT NULL) AS note
      FROM r JOIN d ON r.rowkey = d.rowkey
      WHERE r.op = 'U' AND (d.last_d IS NULL OR r.pos > d.last_d) GROUP BY r.rowkey)
SELECT p.rowkey, p.acct_key, p.posn_as_of_dt, p.product_code, p.qty, p.mkt_val_cents, p.ccy, p.status, p.note
FROM positions p WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.rowkey = p.rowkey)
UNION ALL
SELECT d.rowkey,
       CASE WHEN d.last_d IS NULL THEN p.acct_key END,
       CASE WHEN d.last_d IS NULL THEN p.posn_as_of_dt END,
       CASE WHEN d.last_d IS NULL THEN p.product_code END,
       coalesce(u.qty, CASE WHEN d.last_d IS NULL THEN p.qty END),
       coalesce(u.mkt_val_cents, CASE WHEN d.last_d IS NULL THEN p.mkt_val_cents END),
       CASE WHEN d.last_d IS NULL THEN p.ccy END,
       coalesce(u.status, CASE WHEN d.last_d IS NULL THEN p.status END),
       coalesce(u.note, CASE WHEN d.last_d IS NULL THEN p.note END)
FROM d LEFT JOIN u ON u.rowkey = d.rowkey LEFT JOIN positions p ON p.rowkey = d.rowkey
WHERE d.last_u IS NOT NULL AND (d.last_d IS NULL OR d.last_u > d.last_d)
"""

KEYED_FULL_SCAN_SQL = "SELECT rowkey, status, qty, note FROM positions"

KEYED_FILTERED_SCAN_SQL = """
SELECT rowkey, status, qty FROM positions
WHERE (qty > 0 OR qty IS NULL) AND (status = 'open' OR status IS NULL)
"""

KEYED_FILTERED_SCAN_STRICT_SQL = """
SELECT rowkey, status, qty FROM positions WHERE qty > 0 AND status = 'open'
"""

KEYED_PREFIX_SCAN_SQL = "SELECT * FROM positions WHERE starts_with(rowkey, '0010')"

KEYED_PREFIX_KEY_SCAN_SQL = "SELECT rowkey FROM positions WHERE starts_with(rowkey, '0010')"

SCHEMA_ON_READ_PROJECTION_SQL = """
SELECT rowkey AS "ROWKEY", status, CAST(NULL AS BIGINT) AS "Qty", CAST(NULL AS BIGINT) AS other
FROM positions
"""

BULK_KEY_LOOKUP_SQL = """
SELECT p.* FROM probes q LEFT JOIN positions p ON p.rowkey = q.probe WHERE q.probe_kind = 'KEY'
"""

BULK_KEY_LOOKUP_HITS_ONLY_SQL = """
SELECT p.* FROM probes q JOIN positions p ON p.rowkey = q.probe WHERE q.probe_kind = 'KEY'
"""

PREFIX_SET_JOIN_SQL = """
SELECT p.* FROM probes q JOIN positions p ON starts_with(p.rowkey, q.probe)
WHERE q.probe_kind = 'PREFIX'
"""

PREFIX_VALUE_JOIN_SQL = """
SELECT p.* FROM probes q JOIN positions p
  ON starts_with(p.rowkey, q.probe) AND (p.status = q.status OR p.status IS NULL)
WHERE q.probe_kind = 'PREFIX' AND q.status IS NOT NULL
"""

_UPSERTS = """
ch AS (SELECT DISTINCT * FROM position_changes WHERE op = 'U'),
w AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY seq DESC, change_id DESC) = 1)
"""

KEYED_PUT_MERGE_SQL = """
WITH ch AS (SELECT DISTINCT * FROM position_changes WHERE op = 'U'),
m AS (SELECT rowkey,
             arg_max(status, (seq, change_id)) FILTER (WHERE status IS NOT NULL) AS status,
             arg_max(qty, (seq, change_id)) FILTER (WHERE qty IS NOT NULL) AS qty,
             arg_max(mkt_val_cents, (seq, change_id)) FILTER (WHERE mkt_val_cents IS NOT NULL) AS mkt_val_cents,
             arg_max(note, (seq, change_id)) FILTER (WHERE note IS NOT NULL) AS note
      FROM ch GROUP BY rowkey)
SELECT coalesce(p.rowkey, m.rowkey) AS rowkey, p.acct_key, p.posn_as_of_dt, p.product_code,
       coalesce(m.qty, p.qty) AS qty, coalesce(m.mkt_val_cents, p.mkt_val_cents) AS mkt_val_cents,
       p.ccy, coalesce(m.status, p.status) AS status, coalesce(m.note, p.note) AS note
FROM positions p FULL OUTER JOIN m ON p.rowkey = m.rowkey
"""

KEYED_COLUMN_UPSERT_SQL = "WITH " + _UPSERTS + """
SELECT coalesce(p.rowkey, w.rowkey) AS rowkey, p.acct_key, p.posn_as_of_dt, p.product_code,
       CASE WHEN w.rowkey IS NULL THEN p.qty ELSE w.qty END AS qty,
       CASE WHEN w.rowkey IS NULL THEN p.mkt_val_cents ELSE w.mkt_val_cents END AS mkt_val_cents,
       p.ccy,
       CASE WHEN w.rowkey IS NULL THEN p.status ELSE w.status END AS status,
       CASE WHEN w.rowkey IS NULL THEN p.note ELSE w.note END AS note
FROM positions p FULL OUTER JOIN w ON p.rowkey = w.rowkey
"""

KEYED_ROW_REPLACE_SQL = "WITH " + _UPSERTS + """
SELECT * FROM positions p WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.rowkey = p.rowkey)
UNION ALL
SELECT rowkey, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), qty, mkt_val_cents,
       CAST(NULL AS VARCHAR), status, note FROM w
"""

KEYED_DELETE_BY_KEY_SQL = """
SELECT * FROM positions p
WHERE NOT EXISTS (SELECT 1 FROM position_changes c WHERE c.op = 'D' AND c.rowkey = p.rowkey)
"""

POSITION_CHANGE_COMPACTION_SQL = """
SELECT DISTINCT change_id, batch_id, rowkey, seq, op, status, qty, mkt_val_cents, note, change_ts
FROM position_changes
QUALIFY row_number() OVER (PARTITION BY batch_id, rowkey ORDER BY seq DESC, change_id DESC) = 1
"""

MAPPED_PROJECTION_SQL = "SELECT acct_key, posn_as_of_dt FROM positions"

SELECT_BY_TYPE_SQL = "SELECT posn_as_of_dt, qty, mkt_val_cents FROM positions"

# After each batch: the changes of that batch and all earlier ones applied, rows counted, qty summed.
POSITION_BATCH_REPLAY_SQL = """
WITH b AS (SELECT DISTINCT batch_id AS b FROM position_changes),
ch AS (SELECT DISTINCT * FROM position_changes),
r AS (SELECT b.b, ch.*, row_number() OVER (PARTITION BY b.b, ch.rowkey ORDER BY ch.seq, ch.change_id) AS pos
      FROM b JOIN ch ON ch.batch_id <= b.b),
d AS (SELECT b, rowkey, max(pos) FILTER (WHERE op = 'D') AS last_d, max(pos) FILTER (WHERE op = 'U') AS last_u
      FROM r GROUP BY b, rowkey),
u AS (SELECT r.b, r.rowkey, arg_max(r.qty, r.pos) FILTER (WHERE r.qty IS NOT NULL) AS qty
      FROM r JOIN d ON d.b = r.b AND d.rowkey = r.rowkey
      WHERE r.op = 'U' AND (d.last_d IS NULL OR r.pos > d.last_d) GROUP BY r.b, r.rowkey),
t AS (SELECT b.b, p.rowkey, p.qty FROM b, positions p
      WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.b = b.b AND d.rowkey = p.rowkey)
      UNION ALL
      SELECT d.b, d.rowkey, coalesce(u.qty, CASE WHEN d.last_d IS NULL THEN p.qty END)
      FROM d LEFT JOIN u ON u.b = d.b AND u.rowkey = d.rowkey LEFT JOIN positions p ON p.rowkey = d.rowkey
      WHERE d.last_u IS NOT NULL AND (d.last_d IS NULL OR d.last_u > d.last_d))
SELECT b AS batch_id, count(*) AS n_rows, sum(qty)::BIGINT AS qty_total FROM t GROUP BY b
"""

KEYED_TABLE_COMPACTION_SQL = ("WITH a AS (" + EOD_POSITION_LOAD_SQL.replace("position_changes", "position_corrections")
                              .replace("change_id", "correction_id") + """),
r AS (SELECT left(rowkey, 3) AS key_range, 1 AS c, 0 AS b, 0 AS a, NULL AS qty FROM (SELECT DISTINCT * FROM position_corrections)
      UNION ALL SELECT left(rowkey, 3), 0, 1, 0, NULL FROM positions
      UNION ALL SELECT left(rowkey, 3), 0, 0, 1, qty FROM a)
SELECT key_range, sum(c) > 0 AS touched, sum(c)::BIGINT AS n_changes, sum(b)::BIGINT AS n_before,
       sum(a)::BIGINT AS n_after, sum(qty)::BIGINT AS qty_total
FROM r GROUP BY key_range
""")
