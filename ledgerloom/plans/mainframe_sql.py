"""Expected-result SQL (DuckDB dialect) stating what the mainframe jobs return.

Bytes are read through ``hex``; code page 037 text goes through a lookup list
of the 256 characters, computed from Python's codec.
"""

_CP037 = bytes(range(256)).decode("cp037")
_LOOKUP = "[" + ", ".join("'" + ch.replace("'", "''") + "'" for ch in _CP037) + "]"


def _text(hexcol: str, offset: int, length: int) -> str:
    return (f"array_to_string(list_transform(range({length}), lambda i: {_LOOKUP}"
            f"[CAST(('0x' || substr({hexcol}, {2 * offset + 1} + 2 * i, 2)) AS INTEGER) + 1]), '')")


def _zoned(hexcol: str, offset: int, length: int, signed: bool) -> str:
    h = f"substr({hexcol}, {2 * offset + 1}, {2 * length})"
    pat = "(F[0-9])*[CDF][0-9]" if signed else "(F[0-9])+"
    digits = f"regexp_replace({h}, '[0-9A-F]([0-9])', '\\1', 'g')"
    sign = f"(CASE WHEN substr({h}, {2 * length - 1}, 1) = 'D' THEN -1 ELSE 1 END)" if signed else "1"
    return f"(CASE WHEN regexp_full_match({h}, '{pat}') THEN CAST({digits} AS BIGINT) * {sign} END)"


def _packed(h: str, nbytes: int, precision: int, scale: int) -> str:
    ndig = 2 * nbytes - 1
    digits = f"substr({h}, 1, {ndig})"
    sign = f"substr({h}, {ndig + 1}, 1)"
    return (f"(CASE WHEN regexp_full_match({h}, '[0-9]+[A-F]') THEN CAST(CAST({digits} AS DECIMAL(38, 0)) / "
            f"{10 ** scale} * (CASE WHEN {sign} IN ('B', 'D') THEN -1 ELSE 1 END) AS DECIMAL({precision}, {scale})) END)")


_H = "hex(record)"
_LOT = f"CAST(('0x' || substr({_H}, 75, 4)) AS INTEGER)"

_DECODED = f"""
d AS (SELECT file_name, rec_no, {_text(_H, 0, 13)} AS acct_key,
             CAST({_zoned(_H, 13, 8, False)} AS INTEGER) AS posn_dt,
             {_zoned(_H, 21, 9, True)} AS qty,
             {_packed(f"substr({_H}, 61, 14)", 7, 13, 2)} AS mkt_val,
             CAST(CASE WHEN {_LOT} >= 32768 THEN {_LOT} - 65536 ELSE {_LOT} END AS INTEGER) AS lot_cnt,
             {_text(_H, 39, 3)} AS ccy, {_text(_H, 42, 6)} AS filler
      FROM mf_records WHERE layout = 'POSN_FIXED')
"""

MAINFRAME_POSITION_DECODE_SQL = "WITH " + _DECODED + """
SELECT d.file_name, CAST(dense_rank() OVER (ORDER BY d.file_name) - 1 AS INTEGER) AS file_id,
       rec_no AS record_id, acct_key, posn_dt, qty, mkt_val, lot_cnt, ccy, filler
FROM d
"""

MAINFRAME_TXN_ARRAY_DECODE_SQL = f"""
WITH t AS (SELECT file_name, rec_no, {_H} AS h, {_text(_H, 0, 13)} AS acct_key,
                  CAST({_zoned(_H, 13, 2, False)} AS INTEGER) AS txn_cnt
           FROM mf_records WHERE layout = 'TXN_VAR')
SELECT file_name, rec_no AS record_id, acct_key, txn_cnt,
       CASE WHEN txn_cnt IS NOT NULL AND txn_cnt <= 12 THEN
         CAST(list_transform(range(txn_cnt), lambda i: {_packed("substr(h, 31 + 10 * i, 10)", 5, 9, 2)})
              AS DECIMAL(9, 2)[]) END AS txn_amts
FROM t
"""

POSITION_DOMAIN_ROUTING_SQL = "WITH " + _DECODED + """
SELECT file_name, rec_no, rtrim(acct_key, ' ') AS acct_key,
       CASE WHEN regexp_full_match(acct_key, '[0-9]{13}') AND posn_dt IS NOT NULL AND qty IS NOT NULL
                 AND mkt_val IS NOT NULL THEN 'position_main' ELSE 'position_error' END AS destination
FROM d
"""

POSITION_MAINFRAME_RECONCILIATION_SQL = "WITH " + _DECODED + """,
k AS (SELECT *, CASE WHEN regexp_full_match(rtrim(acct_key, ' '), '[0-9]{13}') AND qty IS NOT NULL
                      AND mkt_val IS NOT NULL AND posn_dt IS NOT NULL
                      AND try_strptime(lpad(CAST(posn_dt AS VARCHAR), 8, '0'), '%Y%m%d') IS NOT NULL
                 THEN rtrim(acct_key, ' ') || '#' ||
                      CAST(CAST(epoch(CAST(try_strptime(lpad(CAST(posn_dt AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE)) AS BIGINT) AS VARCHAR)
                 END AS rowkey FROM d)
SELECT k.file_name, k.rec_no, k.rowkey,
       CASE WHEN k.rowkey IS NULL THEN 'INVALID' WHEN p.rowkey IS NULL THEN 'MISSING'
            WHEN p.qty = k.qty AND p.mkt_val_cents = k.mkt_val * 100 THEN 'MATCH' ELSE 'DIFF' END AS status
FROM k LEFT JOIN positions p ON p.rowkey = k.rowkey
"""

# The last good record per row key sets its columns; the others keep their stored values.
MAINFRAME_POSITION_LOAD_SQL = POSITION_MAINFRAME_RECONCILIATION_SQL.split("SELECT k.file_name", 1)[0] + """,
l AS (SELECT * FROM k WHERE rowkey IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY file_name DESC, rec_no DESC) = 1)
SELECT coalesce(p.rowkey, l.rowkey) AS rowkey, coalesce(rtrim(l.acct_key, ' '), p.acct_key) AS acct_key,
       coalesce(CAST(split_part(l.rowkey, '#', 2) AS BIGINT), p.posn_as_of_dt) AS posn_as_of_dt, p.product_code,
       coalesce(l.qty, p.qty) AS qty, coalesce(CAST(l.mkt_val * 100 AS BIGINT), p.mkt_val_cents) AS mkt_val_cents,
       CASE WHEN l.rowkey IS NULL THEN p.ccy ELSE l.ccy END AS ccy, p.status, p.note
FROM l FULL JOIN positions p ON p.rowkey = l.rowkey
"""

# Holds for records as long as their count says.
MAINFRAME_FILE_TOTALS_SQL = "WITH a AS (" + MAINFRAME_TXN_ARRAY_DECODE_SQL + """),
o AS (SELECT *, coalesce(bool_and(txn_cnt <= 12 AND txn_cnt IS NOT NULL) OVER (
                  PARTITION BY file_name ORDER BY record_id), true) AS framed FROM a),
b AS (SELECT file_name, sum(octet_length(record))::BIGINT AS n_bytes FROM mf_records WHERE layout = 'TXN_VAR' GROUP BY 1)
SELECT b.file_name, b.n_bytes, bool_and(framed) AS complete, count(*) FILTER (framed) AS n_records,
       count(DISTINCT rtrim(acct_key, ' ')) FILTER (framed) AS n_accounts,
       coalesce(sum(txn_cnt) FILTER (framed), 0)::BIGINT AS n_amounts,
       coalesce(sum(list_sum(txn_amts)) FILTER (framed), 0)::DECIMAL(38, 2) AS total_amount
FROM o JOIN b USING (file_name) GROUP BY 1, 2
"""

# The records of all files one after the other, up to the first whose count is unreadable.
MAINFRAME_TRANSACTION_LOAD_SQL = "WITH a AS (" + MAINFRAME_TXN_ARRAY_DECODE_SQL + f"""),
o AS (SELECT a.*, {_H} AS h,
             sum(octet_length(record)) OVER (ORDER BY a.file_name, record_id) - octet_length(record) AS record_offset,
             bool_and(coalesce(txn_cnt <= 12, false)) OVER (ORDER BY a.file_name, record_id) AS framed
      FROM a JOIN mf_records m ON m.file_name = a.file_name AND m.rec_no = a.record_id AND m.layout = 'TXN_VAR')
SELECT record_offset::BIGINT AS record_offset, i::INTEGER AS item_no, acct_key, txn_amts[i] AS amount
FROM (SELECT record_offset, rtrim(acct_key, ' ') AS acct_key, txn_amts, unnest(range(1, len(txn_amts) + 1)) AS i
      FROM o WHERE framed AND regexp_full_match(rtrim(acct_key, ' '), '[0-9]{{13}}')
               AND regexp_full_match(substr(h, 31), '([0-9]{{9}}[CDF])*'))
"""
