"""Keyed-table reads, joins and mutations on a small hand-made table."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collected import rows
from ledgerloom.operators import keyed

SCHEMA = "rowkey string, status string, qty bigint, note string"
TABLE = [("A1#1", "open", 10, "x"), ("A1#2", None, 20, "y"), ("A10#1", "closed", -5, None),
         ("B2#1", "open", None, "z")]
CHANGES_SCHEMA = "rowkey string, status string, qty bigint, seq bigint, change_id bigint"
CHANGES = [("A1#1", None, 11, 1, 1), ("A1#2", "held", 21, 1, 2), ("C3#1", "new", None, 1, 3)]


@pytest.fixture
def table(spark):
    return spark.createDataFrame(TABLE, SCHEMA)


@pytest.fixture
def changes(spark):
    return spark.createDataFrame(CHANGES, CHANGES_SCHEMA)


def keys(df):
    return sorted(r[0] for r in df.collect())


def test_filtered_scan_lets_missing_cells_pass(table):
    f = [keyed.ColumnFilter("qty", ">", 0)]
    assert keys(keyed.filtered_scan(table, f)) == ["A1#1", "A1#2", "B2#1"]
    assert keys(keyed.filtered_scan(table, f, strict=True)) == ["A1#1", "A1#2"]


def test_filter_on_absent_column(table):
    f = [keyed.ColumnFilter("missing", "=", 1)]
    assert len(keys(keyed.filtered_scan(table, f))) == 4
    assert keys(keyed.filtered_scan(table, f, strict=True)) == []


def test_prefix_scan_is_literal_and_case_sensitive(table):
    assert keys(keyed.prefix_scan(table, "A1")) == ["A1#1", "A1#2", "A10#1"]
    assert keys(keyed.prefix_scan(table, "A1#")) == ["A1#1", "A1#2"]
    assert keys(keyed.prefix_scan(table, "a1")) == []
    assert keys(keyed.prefix_scan(table, "A%")) == []
    assert keyed.prefix_key_scan(table, "A1#", key_name="k").columns == ["k"]


def test_project_matches_names_exactly(table):
    schema = T.StructType([T.StructField("ROWKEY", T.StringType()), T.StructField("other", T.LongType()),
                           T.StructField("Qty", T.LongType())])
    out = keyed.project(table, schema)
    assert out.columns == ["ROWKEY", "other", "Qty"]
    assert all(r["other"] is None and r["Qty"] is None for r in out.collect())


def test_lookup_keeps_repeats_and_misses(spark, table):
    probes = spark.createDataFrame([("A1#1",), ("A1#1",), ("ZZ",)], "k string")
    out = rows(keyed.lookup_keys(table, probes, "k"))
    assert out == sorted([TABLE[0], TABLE[0], (None, None, None, None)], key=repr)
    assert len(keyed.lookup_keys(table, probes, "k", keep_misses=False).collect()) == 2


def test_prefix_join_repeats_overlaps(spark, table):
    probes = spark.createDataFrame([("A1",), ("A1#",), ("ZZ",)], "p string")
    assert keys(keyed.prefix_join(table, probes, "p")) == ["A1#1", "A1#1", "A1#2", "A1#2", "A10#1"]


def test_prefix_value_join(spark, table):
    probes = spark.createDataFrame([("A1", "open")], "p string, status string")
    assert keys(keyed.prefix_join(table, probes, "p", value_col="status")) == ["A1#1", "A1#2"]
    assert keys(keyed.prefix_join(table, probes, "p", value_col="status", strict=True)) == ["A1#1"]


def test_prefix_join_plans_no_cartesian_product(spark, table):
    probes = spark.createDataFrame([("A1",)], "p string")
    plan = keyed.prefix_join(table, probes, "p")._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def _by_key(df):
    return {r["rowkey"]: (r["status"], r["qty"], r["note"]) for r in df.collect()}


def test_put_keeps_stored_value_on_null(table, changes):
    out = _by_key(keyed.put_merge(table, changes, ["status", "qty"], ["seq", "change_id"]))
    assert out["A1#1"] == ("open", 11, "x")
    assert out["A1#2"] == ("held", 21, "y")
    assert out["C3#1"] == ("new", None, None)
    assert len(out) == 5


def test_upsert_erases_on_null(table, changes):
    out = _by_key(keyed.column_upsert(table, changes, ["status", "qty"], ["seq", "change_id"]))
    assert out["A1#1"] == (None, 11, "x")
    assert out["A1#2"] == ("held", 21, "y")
    assert len(out) == 5


def test_row_replace_erases_unmentioned_columns(table, changes):
    out = _by_key(keyed.row_replace(table, changes, ["status", "qty"], ["seq", "change_id"]))
    assert out["A1#1"] == (None, 11, None)
    assert out["A1#2"] == ("held", 21, None)
    assert out["B2#1"] == ("open", None, "z")


def test_delete_uses_first_column(spark, table):
    ks = spark.createDataFrame([("A1#1", 1), ("A1#1", 2), ("ZZ", 3)], "k string, n int")
    assert keys(keyed.delete_keys(table, ks)) == ["A1#2", "A10#1", "B2#1"]


def test_null_key_fails_the_load(spark, table):
    bad = spark.createDataFrame([(None, "x", 1, 1, 1)], CHANGES_SCHEMA)
    with pytest.raises(Exception, match="null rowkey"):
        keyed.put_merge(table, bad, ["status", "qty"], ["seq", "change_id"]).collect()


def test_broadcast_and_shuffled_merges_agree(table, changes):
    a = rows(keyed.put_merge(table, changes, ["status", "qty"], ["seq", "change_id"]))
    b = rows(keyed.put_merge(table, changes, ["status", "qty"], ["seq", "change_id"], broadcast_limit=-1))
    assert a == b


def _replay(stored, log):
    """Brute force: apply a change log row by row in (seq, change_id) order."""
    table = {k: dict(v) for k, v in stored.items()}
    for rk, op, status, qty, seq, cid in sorted(log, key=lambda r: (r[4], r[5])):
        if op == "D":
            table.pop(rk, None)
            continue
        row = table.setdefault(rk, {"status": None, "qty": None, "note": None})
        if status is not None:
            row["status"] = status
        if qty is not None:
            row["qty"] = qty
    return {k: (v["status"], v["qty"], v["note"]) for k, v in table.items()}


change = st.tuples(st.sampled_from(["A1#1", "A1#2", "C3#1", "D4#1"]), st.sampled_from(["U", "D"]),
                   st.one_of(st.none(), st.sampled_from(["open", "held"])),
                   st.one_of(st.none(), st.integers(-3, 3)), st.integers(0, 3))


@settings(max_examples=25, deadline=None)
@given(st.lists(change, max_size=8))
def test_change_log_equals_row_by_row_replay(spark, log):
    log = [(*c, i) for i, c in enumerate(log)]
    stored = {r[0]: {"status": r[1], "qty": r[2], "note": r[3]} for r in TABLE}
    table = spark.createDataFrame(TABLE, SCHEMA)
    ch = spark.createDataFrame(log, "rowkey string, op string, status string, qty bigint, seq bigint, change_id bigint")
    out = _by_key(keyed.apply_change_log(table, ch, ["status", "qty"], ["seq", "change_id"]))
    assert out == _replay(stored, log)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="A1#%", max_size=4), max_size=5))
def test_prefix_join_equals_brute_force(spark, prefixes):
    table = spark.createDataFrame(TABLE, SCHEMA)
    probes = spark.createDataFrame([(p,) for p in prefixes], "p string")
    expect = sorted(k for p in prefixes for (k, *_r) in TABLE if k.startswith(p))
    assert keys(keyed.prefix_join(table, probes, "p")) == expect


@pytest.mark.parametrize("pushed", [0, 64])
def test_prefixes_reach_over_key_ranges(spark, monkeypatch, pushed):
    monkeypatch.setattr(keyed, "PUSHED_PREFIXES", pushed)
    rng = random.Random(5)
    stored = ["".join(rng.choices("ab€", k=rng.randint(0, 7))) for _ in range(3000)] + [None]
    prefixes = ["", *["".join(rng.choices("ab€z", k=rng.randint(1, 6))) for _ in range(90)]]
    table = spark.createDataFrame([(k, i) for i, k in enumerate(stored)], "rowkey string, n long").repartition(3)
    for wanted in (prefixes, prefixes[1:], prefixes[-2:]):
        got = keyed.prefix_join(table, spark.createDataFrame([(p,) for p in wanted], "p string"), "p")
        assert sorted(r.n for r in got.collect()) == sorted(i for p in wanted for i, k in enumerate(stored) if k is not None and k.startswith(p))


def test_split_log_summaries_merge_to_the_whole(spark):
    log = [("A1#1", "U", "held", None, 2, 5), ("A1#1", "D", None, None, 1, 4), ("A1#2", "D", None, None, 3, 6),
           ("A1#2", "U", None, 7, 4, 7), ("C3#1", "U", "open", 1, 1, 8)]
    sch = "rowkey string, op string, status string, qty bigint, seq bigint, change_id bigint"
    table = spark.createDataFrame(TABLE, SCHEMA)
    whole = _by_key(keyed.apply_change_log(table, spark.createDataFrame(log, sch), ["status", "qty"], ["seq", "change_id"]))
    a = keyed.change_log_summary(spark.createDataFrame(log[:2], sch), ["status", "qty"], ["seq", "change_id"])
    b = keyed.change_log_summary(spark.createDataFrame(log[2:], sch), ["status", "qty"], ["seq", "change_id"])
    merged = keyed.merge_summaries(b, a, ["status", "qty"])
    assert _by_key(keyed.apply_summary(table, merged, ["status", "qty"])) == whole


def test_prefix_scan_reaches_parquet_reader(spark, scratch):
    spark.createDataFrame(TABLE, SCHEMA).write.parquet(scratch)
    plan = keyed.prefix_scan(spark.read.parquet(scratch), "A1")._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(rowkey,A1)" in plan
