"""Streams: results equal the batch job for any split, across a restart, and replays change nothing."""

import datetime as dt

from pyspark.sql import functions as F

from collected import rows
from ledgerloom.operators import keyed
from ledgerloom.operators.versions import CHANGE_ORDER
from ledgerloom.plans.positions import POSITION_VALUES

POSITIONS = ("rowkey string, acct_key string, posn_as_of_dt bigint, product_code string, qty bigint, "
             "mkt_val_cents bigint, ccy string, status string, note string")
CHANGES = ("change_id bigint, batch_id bigint, rowkey string, seq bigint, op string, status string, qty bigint, "
           "mkt_val_cents bigint, note string, change_ts timestamp")


def _changes(spark):
    t = dt.datetime(2026, 4, 1)
    return spark.createDataFrame([
        (1, 1, "A1#1", 5, "U", None, 11, None, None, t), (2, 1, "A1#2", 1, "U", "held", 21, None, None, t),
        (3, 1, "C3#1", 1, "U", "new", None, None, None, t), (4, 2, "A1#1", 3, "D", None, None, None, None, t),
        (5, 2, "A1#2", 2, "D", None, None, None, None, t), (6, 2, "C3#1", 2, "U", None, 4, None, "n", t)], CHANGES)


def test_replay_resumes_after_a_stop(spark, scratch):
    from ledgerloom.plans.positions import replay_batches

    base = spark.createDataFrame([("A1#1", "A1", 1, "P", 10, 100, "USD", "open", "x")], POSITIONS)
    changes = _changes(spark)
    first = rows(replay_batches(spark, base, changes.where("batch_id = 1"), scratch))
    again = rows(replay_batches(spark, base, changes, scratch))
    fresh = rows(replay_batches(spark, base, changes, scratch + "_fresh"))
    assert first == [fresh[0]] and again == fresh
    # Batches apply one after another: batch 2's delete of A1#1 comes after batch 1's upsert,
    # although its seq is lower.
    after1 = keyed.apply_change_log(base, changes.where("batch_id = 1"), POSITION_VALUES, CHANGE_ORDER)
    after2 = keyed.apply_change_log(after1, changes.where("batch_id = 2"), POSITION_VALUES, CHANGE_ORDER)
    assert fresh[-1][1:] == (after2.count(), after2.agg(F.sum("qty")).first()[0])
