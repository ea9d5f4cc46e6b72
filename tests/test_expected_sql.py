"""Each job with expected-result SQL matches it at the smallest scale and on the odd tables.

Approximate jobs are checked against their stated error bounds instead.
"""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pytest

from ledgerloom.plans import (
                              postings, postings_sql)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def test_approx_distinct_within_five_percent(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r["bus_dt"]: r["approx_accounts"] for r in postings.approx_distinct_accounts_per_day(spark, d).collect()}
    exact = dict(_duck(d).execute(f"""SELECT {postings_sql.BUS_DT} AS d, count(DISTINCT acct_key)
        FROM posting_events WHERE {postings_sql.BUS_DT} IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r["txn_type"]: (r["p50"], r["p99"]) for r in postings.approx_amount_quantiles(spark, d).collect()}
    con = _duck(d)
    groups = con.execute("""SELECT upper(trim(txn_type, ' ')) AS t, list(amount_cents ORDER BY amount_cents)
        FROM (SELECT DISTINCT * FROM posting_events) WHERE amount_cents IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {g[0] for g in groups}
    for t, values in groups:
        n = len(values)
        for q, v in zip((0.5, 0.99), got[t]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
