"""Arrival alarms over made-up arrivals, in different splits and with a restart in between."""

import datetime as dt

import pytest

from ledgerloom.streaming import alarms

DAY = dt.datetime(2026, 1, 5)
END = dt.datetime(2100, 1, 1)


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def run_in(spark, scratch, sources, schemas, build, runs):
    """``sources`` are lists of rows ending in their arrival time; each run lands what arrives up to its end."""
    folders = [f"{scratch}/in{n}" for n in range(len(sources))]
    begin = dt.datetime(2000, 1, 1)
    for until in [*runs, END]:
        for rows, schema, folder in zip(sources, schemas, folders):
            part = [r for r in rows if begin < r[-1] <= until]
            spark.createDataFrame(part + ([(None,) * (len(rows[0]) - 1) + (END,)] if until == END else []), schema).write.mode("append").parquet(folder)
        streams = [spark.readStream.schema(schema).parquet(folder) for schema, folder in zip(schemas, folders)]
        alarms.start_alarm(build(*streams), f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
        begin = until
    return sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())


@pytest.mark.parametrize("runs", [[], [at(2.5)], [at(1), at(2), at(3.2)]])
def test_each_file_is_reported_once(spark, scratch, runs):
    files = [("both", at(1)), ("edge", at(2)), ("late", at(1)), ("alone", at(3))]
    controls = [("both", at(1.5)), ("both", at(9)), ("edge", at(1)), ("late", at(2.1)), ("early", at(0.5)), ("early", at(4))]
    got = run_in(spark, scratch, [files, controls], ["file_name string, arrived timestamp"] * 2, alarms.missing_halves, runs)
    assert got == [("alone", "MISSING_CONTROL", at(4)), ("both", "COMPLETE", at(1.5)), ("early", "MISSING_FILE", at(1.5)),
                   ("edge", "COMPLETE", at(2)), ("late", "MISSING_CONTROL", at(2))]


@pytest.mark.parametrize("runs", [[], [at(30), at(200)]])
def test_postings_without_a_position_are_reported_once(spark, scratch, runs):
    week = 7 * 24
    postings = [(1, 10, "a", at(1)), (1, 10, "a", at(1)), (2, 11, "a", at(40)), (3, 12, "b", at(2)), (4, 13, "c", at(300)), (5, 14, "d", at(5))]
    positions = [("a", at(1 + week)), ("b", at(1.9)), ("d", at(5)), ("d", at(6)), ("b", at(2.1 + week))]
    got = run_in(spark, scratch, [postings, positions], ["event_id long, txn_id long, acct_key string, ingest_ts timestamp",
                                                         "acct_key string, arrived timestamp"], alarms.unconfirmed_postings, runs)
    assert got == [(3, 12, "b", at(2 + week)), (4, 13, "c", at(300 + week))]


def test_a_busy_account_meets_one_row_per_posting(spark, scratch):
    """Many positions of one account, all too early or confirming: what is kept stays one row per period."""
    postings = [(i, i, "a", at(i)) for i in range(1, 60)]
    positions = [("a", at(i / 4)) for i in range(1, 160)]
    got = run_in(spark, scratch, [postings, positions], ["event_id long, txn_id long, acct_key string, ingest_ts timestamp",
                                                         "acct_key string, arrived timestamp"], alarms.unconfirmed_postings, [at(20)])
    assert [r[0] for r in got] == list(range(40, 60))
    kept = spark.read.parquet(f"{scratch}/ckpt/kept/batch_id=0/attempt=*/positions")
    assert kept.count() == kept.select("acct_key", "period").distinct().count() <= 3


def test_a_batch_stopped_after_its_reports_adds_nothing(spark, scratch):
    schema = "event_id long, txn_id long, acct_key string, at long, is_posting boolean"
    spark.createDataFrame([(1, 10, "a", 5, True), (None, None, None, 10**15, True), (None, None, None, 10**15, False)], schema).write.parquet(f"{scratch}/in")
    watch = alarms.unconfirmed_postings(spark.createDataFrame([], "event_id long, txn_id long, acct_key string, ingest_ts timestamp"),
                                        spark.createDataFrame([], "acct_key string, arrived timestamp"))
    for run in range(2):  # the second run has a new checkpoint log, but finds the first one's unfinished batch
        spark.range(1).write.mode("append").parquet(f"{scratch}/ckpt{run}/kept/batch_id=0/attempt=stopped/waiting")
        arrivals = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        alarms.start_alarm(alarms.Watch(arrivals, watch.kept, watch.step), f"{scratch}/out", f"{scratch}/ckpt{run}").awaitTermination()
    assert [r.event_id for r in spark.read.parquet(f"{scratch}/out").collect()] == [1]
