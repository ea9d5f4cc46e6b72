"""Feeds, routing, the load chain, retention and stream replay on small hand-made inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from collected import rows
from ledgerloom.operators.pipeline import Chain, HaltBatch, Load, SkipBatch, Transform
from ledgerloom.operators.routing import route
from ledgerloom.plans.feeds import body_lines, reconcile_controls, validate_files
from ledgerloom.plans.upkeep import expired_directories, schema_inventory

LINES = "file_name string, line_no bigint, line string"
CONTROLS = ("file_name string, pp_code string, feed_code string, bus_date string, file_type string, "
            "delimiter string, header_count int, trailer_count int, declared_count bigint, count_adjust int, "
            "received_ts timestamp")


def _lines(spark, name, texts):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)], LINES)


def _status(spark, lines, controls=None):
    controls = controls if controls is not None else spark.createDataFrame([], CONTROLS)
    return {r["file_name"]: (r["body_count"], r["trailer_value"], r["expected"], r["status"])
            for r in validate_files(lines, controls).collect()}


def test_feed_counts_against_trailer(spark):
    ok = _lines(spark, "P_TRAN_20260105_1.dat", ["HDR", "A,1", "B,2", "TRL0002"])
    assert _status(spark, ok)["P_TRAN_20260105_1.dat"] == (2, 2, 2, "OK")
    off = _lines(spark, "P_TRAN_20260105_2.dat", ["HDR", "A,1", "B,2", "TRL0004"])
    assert _status(spark, off)["P_TRAN_20260105_2.dat"][3] == "COUNT_MISMATCH"
    ctl = spark.createDataFrame([("P_TRAN_20260105_2.dat", "P", "TRAN", "20260105", "DELIMITED", ",", 1, 1,
                                  None, 2, dt.datetime(2026, 1, 6))], CONTROLS)
    assert _status(spark, off, ctl)["P_TRAN_20260105_2.dat"] == (2, 4, 4, "OK")


def test_feed_carriage_returns_blank_lines_and_missing(spark):
    lines = _lines(spark, "P_TRAN_20260105_3.dat", ["HDR\r", "A\r", "A\r", "TRL|2\r", ""])
    ctl = spark.createDataFrame([
        ("P_TRAN_20260105_3.dat", "P", "TRAN", "20260105", "DELIMITED", "|", 1, 1, None, 0, dt.datetime(2026, 1, 6)),
        ("P_TRAN_20260105_9.dat", "P", "TRAN", "20260105", "DELIMITED", "|", 1, 1, 5, 0, dt.datetime(2026, 1, 6))],
        CONTROLS)
    st = _status(spark, lines, ctl)
    assert st["P_TRAN_20260105_3.dat"] == (2, 2, 2, "OK")
    assert st["P_TRAN_20260105_9.dat"] == (None, None, 5, "MISSING_FILE")
    no_trailer = _lines(spark, "P_TRAN_20260105_4.dat", ["HDR", "A", "B"])
    assert _status(spark, no_trailer)["P_TRAN_20260105_4.dat"][3] == "NO_COUNT"


def test_body_lines_drop_header_and_trailer(spark):
    lines = _lines(spark, "P_TRAN_20260105_3.dat", ["HDR1", "HDR2", "", "A", "B", "T1", "T2", ""])
    ctl = spark.createDataFrame([("P_TRAN_20260105_3.dat", "P", "TRAN", "20260105", "DELIMITED", "|", 2, 2,
                                  2, 0, dt.datetime(2026, 1, 6))], CONTROLS)
    v = validate_files(lines, ctl)
    assert rows(body_lines(lines, v).select("line")) == [("A",), ("B",)]


def test_control_reconciliation(spark):
    lines = _lines(spark, "P_TRAN_20260105_1.dat", ["HDR"]).unionByName(_lines(spark, "Q_TRAN_20260105_1.dat", ["x"]))
    ctl = spark.createDataFrame([
        ("P_TRAN_20260105_1.dat", "P", "TRAN", "20260105", "DELIMITED", "|", 1, 1, 1, 0, dt.datetime(2026, 1, 6)),
        ("P_TRAN_20260105_2.dat", "P", "TRAN", "20260105", "DELIMITED", "|", 1, 1, 1, 0, dt.datetime(2026, 1, 6))],
        CONTROLS)
    assert rows(reconcile_controls(lines, ctl)) == [("P", "20260105", 2, 1, 1, 0), ("Q", "20260105", 0, 1, 0, 1)]


def test_routing_sends_undecided_to_error(spark):
    df = spark.createDataFrame([("A",), ("",), (None,)], "acct_key string")
    out = route(df, F.length("acct_key") > 0, "main", "error")
    assert sorted(r["destination"] for r in out.collect()) == ["error", "error", "main"]


def test_chain_feeds_two_sinks(spark):
    sinks = {}
    df = spark.createDataFrame([(1,), (2,), (3,)], "n int")
    res = (Chain(lambda b: df, 7)
           .then(Load(lambda d, b: sinks.__setitem__("raw", (b, d.count()))))
           .then(Transform(lambda d, b: d.where("n > 1")))
           .then(Load(lambda d, b: sinks.__setitem__("kept", (b, d.count()))))
           .run())
    assert sinks == {"raw": (7, 3), "kept": (7, 2)} and res.completed


def test_chain_failures(spark):
    df = spark.createDataFrame([(1,)], "n int")

    def skip(d, b):
        raise SkipBatch("bad file")

    def halt(d, b):
        raise HaltBatch("stop")

    assert not Chain(lambda b: df, 1).then(Transform(skip)).run().completed
    with pytest.raises(HaltBatch):
        Chain(lambda b: df, 1).then(Transform(halt)).run()
    with pytest.raises(TypeError):
        Chain(lambda b: df, 1).then(lambda d, b: d)


def test_retention_boundary(spark):
    as_of = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)
    base = dt.datetime(2026, 4, 15)
    listing = spark.createDataFrame([
        ("/landing/r/f/a", base - dt.timedelta(days=7), True),
        ("/landing/r/f/b", base - dt.timedelta(days=7, hours=23), True),
        ("/landing/r/f/c", base - dt.timedelta(days=8), True),
        ("/landing/r/f/c/part.avro", base - dt.timedelta(days=9), False),
        ("/landing/r/d", base - dt.timedelta(days=90), True)],
        "path string, modification_time timestamp, is_dir boolean")
    out = expired_directories(listing, as_of, keep_days=7)
    assert [(r["path"], r["age_days"]) for r in out.collect()] == [("/landing/r/f/c", 8)]


def test_schema_inventory_groups(spark):
    listing = spark.createDataFrame([
        ("/l/a.avro", False, "s1"), ("/l/b.avro", False, "s1"), ("/l/c.avro", False, "s2"),
        ("/l/d.avro", False, None), ("/l/e.csv", False, None), ("/l", True, None)],
        "path string, is_dir boolean, avro_schema string")
    got = {r["schema_json"]: (r["n_files"], r["paths"]) for r in schema_inventory(listing).collect()}
    assert got == {"s1": (2, ["/l/a.avro", "/l/b.avro"]), "s2": (1, ["/l/c.avro"]), None: (1, ["/l/d.avro"])}


def test_bad_delimited_and_fixed_lines_are_quarantined(spark):
    from ledgerloom.plans.feeds import split_delimited, split_fixed_width

    # Made-up feed lines: one good, one short, one with a bad date, one with three decimals.
    body = spark.createDataFrame([
        ("P_TRAN_20260105_1.dat", 2, "0010000000000|20260105|R1|DEBIT|-12.50||rent"),
        ("P_TRAN_20260105_1.dat", 3, "0010000000000|20260105|R2"),
        ("P_TRAN_20260105_1.dat", 4, "0010000000000|20260230|R3|DEBIT|1.00|USD|x"),
        ("P_TRAN_20260105_1.dat", 5, "0010000000000|20260105|R4|DEBIT|1.005|USD|x"),
        ("NONAME", 6, "")], LINES)
    out = {r["line_no"]: r for r in split_delimited(body).collect()}
    assert [n for n, r in sorted(out.items()) if r["_good"]] == [2]
    assert out[2]["ccy"] is None and str(out[2]["amount"]) == "-12.50" and out[6]["bus_date"] is None
    fixed = spark.createDataFrame([
        ("P_POSN_20260105_1.dat", 2, "0010000000000" + "20260105" + "         -12" + "           1234" + "USD"),
        ("P_POSN_20260105_1.dat", 3, "0010000000000" + "20260105" + "        1 2 " + "           1234" + "USD"),
        ("P_POSN_20260105_1.dat", 4, "short")], LINES)
    got = {r["line_no"]: (r["_good"], r["qty"]) for r in split_fixed_width(fixed).collect()}
    assert got == {2: (True, -12), 3: (True, 12), 4: (False, None)}


def test_statement_failures_are_reported(spark, scratch):
    from ledgerloom.plans.statements import load_statements

    docs = spark.createDataFrame([("ok.xml", "<statements><acct id='1'><txn>5</txn></acct></statements>"),
                                  ("bad.xml", "<statements><acct id='2'><txn>x</txn></acct></statements>")],
                                 "file_name string, xml string")
    load = load_statements(spark, docs, scratch)
    assert rows(load.failures) == [("bad.xml", "INVALID")]
    assert rows(load.rows) == [("ok.xml", "1", "5")]


def test_retention_manifest_is_a_separate_step(spark, scratch):
    from ledgerloom.plans.upkeep import write_deletion_manifest

    expired = spark.createDataFrame([("/landing/r/f/c", dt.datetime(2026, 1, 1), 104)],
                                    "path string, modification_time timestamp, age_days bigint")
    path = write_deletion_manifest(expired, scratch)
    assert rows(spark.read.parquet(path)) == [("/landing/r/f/c",)]


def test_command_line_runner_writes_a_job(spark, data_dir, scratch):
    from ledgerloom.__main__ import main

    assert main(["positions.keyed_prefix_key_scan", data_dir, scratch]) == 0
    keys = [r["rowkey"] for r in spark.read.parquet(scratch).collect()]
    assert keys and all(k.startswith("0010") for k in keys)
    assert main(["no_module_given"]) == 2
