"""Expected-result SQL (DuckDB dialect) stating what the period-end jobs return."""

from ledgerloom.plans.postings_sql import BUS_DT, VALID


def _versions(name: str, where: str) -> str:
    return f"""{name} AS (
    SELECT *, {BUS_DT} AS bus_dt FROM (
        SELECT * FROM (SELECT DISTINCT * FROM posting_events WHERE {where})
        QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY seq DESC, ingest_ts DESC, event_id DESC) = 1)
    WHERE {BUS_DT} < DATE '2026-03-01')"""


BUSINESS_DAY_RESTATEMENT_SQL = f"""
WITH {_versions("b", "ingest_ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'")}, {_versions("a", "true")},
days AS (SELECT DISTINCT coalesce(a.bus_dt, b.bus_dt) AS bus_dt
         FROM a FULL JOIN b ON a.event_id = b.event_id WHERE a.event_id IS NULL OR b.event_id IS NULL)
SELECT bus_dt, (SELECT count(*) FROM b WHERE b.bus_dt = d.bus_dt) AS n_before,
       (SELECT count(*) FROM a WHERE a.bus_dt = d.bus_dt) AS n_after,
       (SELECT sum(amount_cents)::BIGINT FROM b WHERE b.bus_dt = d.bus_dt) AS before_cents,
       (SELECT sum(amount_cents)::BIGINT FROM a WHERE a.bus_dt = d.bus_dt) AS after_cents
FROM days d
"""

POSITION_BREAK_REPORT_SQL = VALID + """,
p AS (SELECT *, CAST(to_timestamp(posn_as_of_dt) AT TIME ZONE 'UTC' AS DATE) AS day FROM positions),
o AS (SELECT *, lag(rowkey) OVER w AS prev_rowkey, lag(day) OVER w AS prev_day,
             mkt_val_cents - lag(mkt_val_cents) OVER w AS change_cents
      FROM p WINDOW w AS (PARTITION BY acct_key, ccy ORDER BY posn_as_of_dt, rowkey)),
s AS (SELECT o.rowkey, o.prev_rowkey, o.change_cents, coalesce(sum(v.amount_cents), 0)::BIGINT AS posted_cents
      FROM o LEFT JOIN v ON v.acct_key = o.acct_key AND v.ccy IS NOT DISTINCT FROM o.ccy
                         AND v.bus_dt > o.prev_day AND v.bus_dt <= o.day
      WHERE o.prev_rowkey IS NOT NULL GROUP BY 1, 2, 3)
SELECT rowkey, prev_rowkey, change_cents, posted_cents, change_cents - posted_cents AS unexplained_cents FROM s
"""
