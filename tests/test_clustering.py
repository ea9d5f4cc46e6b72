"""Clustered files: filters on either column need few of them, and no row is lost."""

import glob
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans.clustering import files_per_filter, transaction_file_clustering
from ledgerloom.sinks.clustered import write_clustered


def _table(spark, n):
    rng = random.Random(n)
    rows = [(i, date(2026, 1, 1) + timedelta(int(rng.triangular(0, 90, 80))), None if i % 97 == 5 else f"{min(999, int(rng.expovariate(.01))):03d}x")
            for i in range(n)]
    return spark.createDataFrame([(i, d, "100x" if i % 3 == 0 else a) for i, d, a in rows], "id long, day date, acct string")


@pytest.mark.parametrize("n, files", [(20000, 64), (10, 64), (1, 64), (0, 64), (5000, 7)])
def test_filters_need_few_files(spark, scratch, n, files):
    table = _table(spark, n)
    by = {"day": F.col("day"), "branch": F.expr("substring(acct, 1, 3)")}
    write_clustered(table, f"{scratch}/out", list(by.values()), files)
    stored = spark.read.schema(table.schema).parquet(f"{scratch}/out")
    assert sorted(stored.collect(), key=lambda r: r.id) == table.collect()
    assert len([f for f in glob.glob(f"{scratch}/out/*.parquet".removeprefix("file:")) if n]) == min(n, files)
    parts = {}
    for r in stored.select("*", F.col("_metadata.file_path").alias("f")).collect():
        for name, value in (("day", str(r.day)), ("branch", r.acct and r.acct[:3])):
            if value:
                parts.setdefault((name, r.f), []).append(value)
    expected = {}
    for (name, _), values in parts.items():
        for v in values:
            expected.setdefault((name, v), [0, 0])[0] += 1
    for name, v in expected:
        expected[name, v][1] = sum(c == name and min(x) <= v <= max(x) for (c, _), x in parts.items())
    got = {(r[0], r[1]): [r[2], r[3]] for r in files_per_filter(stored, by).collect()}
    assert got == expected
    if n == 20000:
        for name in by:
            needed = [f for (c, _), (_, f) in got.items() if c == name]
            assert sum(needed) / len(needed) <= 24


def test_transactions_are_clustered(spark, data_dir):
    got = transaction_file_clustering(spark, data_dir).collect()
    totals = {c: sum(r.n_rows for r in got if r.filter_column == c) for c in ("bus_dt", "branch")}
    assert totals["bus_dt"] == totals["branch"] > 0
    for c in totals:
        needed = [r.n_files for r in got if r.filter_column == c]
        assert sum(needed) / len(needed) <= 24
