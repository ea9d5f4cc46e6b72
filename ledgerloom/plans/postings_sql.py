"""Expected-result SQL (DuckDB dialect) stating what the posting jobs return."""


def bus_dt_sql(col: str) -> str:
    """DuckDB expression reading ``dd-MMM-yy`` text as a date, clamped to month end, else null."""
    mon = (f"list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], "
           f"upper(substr({col}, 4, 3)))")
    ok = (f"(regexp_full_match({col}, '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{2}}') AND {mon} IS NOT NULL "
          f"AND TRY_CAST(substr({col}, 1, 2) AS INT) BETWEEN 1 AND 31)")
    first = f"make_date(2000 + TRY_CAST(substr({col}, 8, 2) AS INT), {mon}, 1)"
    return (f"(CASE WHEN {ok} THEN CAST({first} + (least(TRY_CAST(substr({col}, 1, 2) AS INT), "
            f"day(last_day({first}))) - 1)::INTEGER AS DATE) END)")


BUS_DT = bus_dt_sql("bus_date")

CURRENT = """
cur AS (SELECT * FROM (SELECT DISTINCT * FROM posting_events)
        QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY seq DESC, ingest_ts DESC, event_id DESC) = 1)
"""

VALID = "WITH " + CURRENT + f""",
v AS (SELECT *, {BUS_DT} AS bus_dt FROM cur WHERE {BUS_DT} IS NOT NULL)
"""

EOD_TRANSACTION_LOAD_SQL = VALID + """
SELECT acct_key || '#' || CAST(txn_id AS VARCHAR) AS rowkey, acct_key, txn_id, bus_dt,
       upper(trim(txn_type, ' ')) AS txn_type, amount_cents, ccy, channel, seq, event_ts
FROM v
"""

TRANSACTION_INDEX_BUILD_SQL = VALID + """
SELECT acct_key || '#' || CAST(CAST(epoch(bus_dt) AS BIGINT) AS VARCHAR) AS index_key, acct_key, bus_dt,
       count(*) AS n_txn, list_sort(list_distinct(list(txn_id))) AS txn_ids
FROM v GROUP BY acct_key, bus_dt
"""

POSTING_LATEST_VERSION_SQL = "WITH " + CURRENT + " SELECT * FROM cur"

DAILY_ACCOUNT_NET_MOVEMENT_SQL = VALID + """
SELECT acct_key, bus_dt, ccy, count(*) AS n_txn, sum(amount_cents)::BIGINT AS net_cents,
       coalesce(sum(amount_cents) FILTER (WHERE amount_cents < 0), 0)::BIGINT AS debit_cents,
       coalesce(sum(amount_cents) FILTER (WHERE amount_cents > 0), 0)::BIGINT AS credit_cents
FROM v GROUP BY acct_key, bus_dt, ccy
"""

RUNNING_ACCOUNT_BALANCE_SQL = "WITH " + CURRENT + """
SELECT txn_id, acct_key, ccy, event_ts, amount_cents,
       (sum(amount_cents) OVER (PARTITION BY acct_key, ccy ORDER BY event_ts, txn_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_cents
FROM cur WHERE amount_cents IS NOT NULL
"""

LATE_POSTING_REPORT_SQL = """
SELECT DISTINCT event_id, txn_id, seq, acct_key, event_ts, ingest_ts,
       CAST(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS late_seconds
FROM posting_events WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 86400000000
"""

HOURLY_POSTING_VOLUME_SQL = """
SELECT date_trunc('hour', event_ts) AS hour, channel, count(*) AS n_events,
       sum(amount_cents)::BIGINT AS amount_cents
FROM (SELECT DISTINCT * FROM posting_events) GROUP BY 1, 2
"""

TOP_ACCOUNTS_BY_TURNOVER_SQL = VALID + """
SELECT bus_dt, CAST(rank AS INT) AS rank, acct_key, turnover_cents FROM (
  SELECT bus_dt, acct_key, sum(abs(amount_cents))::BIGINT AS turnover_cents,
         row_number() OVER (PARTITION BY bus_dt ORDER BY sum(abs(amount_cents)) DESC, acct_key) AS rank
  FROM v WHERE ccy = 'USD' AND amount_cents IS NOT NULL GROUP BY bus_dt, acct_key)
WHERE rank <= 10
"""

ACCOUNT_SEGMENT_SUMMARY_SQL = "WITH " + CURRENT + """
SELECT a.region, a.product_code, c.ccy, count(*) AS n_txn, count(DISTINCT c.acct_key) AS n_accounts,
       sum(c.amount_cents)::BIGINT AS total_cents
FROM cur c LEFT JOIN accounts a ON a.acct_key = c.acct_key GROUP BY 1, 2, 3
"""

DORMANT_ACCOUNT_POSTINGS_SQL = "WITH " + CURRENT + """
SELECT c.txn_id, c.acct_key, a.status, c.bus_date, c.amount_cents
FROM cur c JOIN accounts a ON a.acct_key = c.acct_key WHERE a.status IN ('DORMANT', 'CLOSED')
"""

REDELIVERY_REPORT_SQL = """
SELECT src_partition, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
       count(*) - count(DISTINCT event_id) AS n_redelivered,
       count(DISTINCT event_id) FILTER (WHERE seq > 1) AS n_corrections
FROM posting_events GROUP BY src_partition
"""

ROW_KEY_DERIVATION_SQL = """
SELECT event_id,
       CASE WHEN acct_key IS NULL OR txn_id IS NULL OR length(acct_key) > 13
                 OR length(CAST(txn_id AS VARCHAR)) > 19 THEN NULL
            ELSE lpad(acct_key, 13, '0') || '#' || lpad(CAST(txn_id AS VARCHAR), 19, '0') END AS rowkey
FROM posting_events
"""

TRANSACTION_DOMAIN_ROUTING_SQL = f"""
SELECT event_id, acct_key,
       CASE WHEN regexp_full_match(acct_key, '[0-9]{{13}}') AND amount_cents IS NOT NULL
                 AND {BUS_DT} IS NOT NULL THEN 'position_main' ELSE 'position_error' END AS destination
FROM posting_events
"""

PARQUET_SCAN_SQL = "SELECT * FROM posting_events"

TOUCHED_PARTITIONS_SQL = """
SELECT DISTINCT 'src_partition=' || coalesce(CAST(src_partition AS VARCHAR), '__HIVE_DEFAULT_PARTITION__')
       || '/channel=' || coalesce(channel, '__HIVE_DEFAULT_PARTITION__') || '/' AS part_path
FROM posting_events WHERE seq > 1
"""

_PRINTED_TS = """(CASE WHEN {c} IS NULL THEN 'null' ELSE strftime({c}, '%Y-%m-%d %H:%M:%S')
  || CASE WHEN microsecond({c}) % 1000000 = 0 THEN ''
          ELSE '.' || rtrim(lpad(CAST(microsecond({c}) % 1000000 AS VARCHAR), 6, '0'), '0') END END)"""


def _printed(c: str, kind: str) -> str:
    if kind == "ts":
        return _PRINTED_TS.format(c=c)
    return f"coalesce(CAST({c} AS VARCHAR), 'null')"


_POSTING_COLUMNS = [("event_id", "n"), ("src_partition", "n"), ("src_offset", "n"), ("txn_id", "n"),
                    ("seq", "n"), ("acct_key", "s"), ("bus_date", "s"), ("event_ts", "ts"),
                    ("ingest_ts", "ts"), ("txn_type", "s"), ("amount_cents", "n"), ("ccy", "s"),
                    ("channel", "s"), ("narrative", "s")]

OUTPUT_SIZE_ESTIMATE_SQL = f"""
SELECT est_bytes, CAST(greatest(1, floor(est_bytes / 268435456)) AS INT) AS n_files FROM (
  SELECT coalesce(sum(octet_length(encode('[' || concat_ws(',', {", ".join(_printed(c, k) for c, k in _POSTING_COLUMNS)}) || ']'))), 0)::BIGINT AS est_bytes
  FROM posting_events)
"""

DATE_TO_EPOCH_SQL = f"""
SELECT bus_date,
       CASE WHEN {BUS_DT} IS NOT NULL THEN
         CAST(epoch(CAST(({BUS_DT})::TIMESTAMP AS TIMESTAMP) AT TIME ZONE 'America/New_York') AS BIGINT) END AS epoch_seconds
FROM (SELECT DISTINCT bus_date FROM posting_events WHERE bus_date IS NOT NULL)
"""

SIZED_PARQUET_WRITE_SQL = f"""
SELECT n_files, (SELECT count(*) FROM posting_events) AS n_rows FROM ({OUTPUT_SIZE_ESTIMATE_SQL})
"""

INDEXED_TRANSACTION_LOOKUP_SQL = VALID + """
SELECT q.probe_id, q.probe, v.txn_id, upper(trim(v.txn_type, ' ')) AS txn_type, v.amount_cents, v.ccy, v.event_ts
FROM probes q LEFT JOIN v ON q.probe = v.acct_key || '#' || CAST(CAST(epoch(v.bus_dt) AS BIGINT) AS VARCHAR)
WHERE q.probe_kind = 'KEY'
"""

INTRADAY_TRANSACTION_CHANGES_SQL = f"""
WITH m AS (SELECT *, {BUS_DT} AS bus_dt, max(seq) OVER (PARTITION BY txn_id ORDER BY ingest_ts, event_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top FROM (SELECT DISTINCT * FROM posting_events)),
c AS (SELECT *, bus_dt IS NOT NULL AS here, lag(bus_dt IS NOT NULL) OVER (PARTITION BY txn_id ORDER BY ingest_ts, event_id)
             AS was_here FROM m WHERE top IS NULL OR seq >= top)
SELECT event_id, ingest_ts, txn_id, CASE WHEN here THEN 'U' ELSE 'D' END AS op,
       CASE WHEN here THEN acct_key || '#' || CAST(txn_id AS VARCHAR) END AS rowkey,
       CASE WHEN here THEN acct_key END AS acct_key, bus_dt, CASE WHEN here THEN upper(trim(txn_type, ' ')) END AS txn_type,
       CASE WHEN here THEN amount_cents END AS amount_cents, CASE WHEN here THEN ccy END AS ccy,
       CASE WHEN here THEN channel END AS channel, CASE WHEN here THEN seq END AS seq,
       CASE WHEN here THEN event_ts END AS event_ts
FROM c WHERE here OR was_here
"""
