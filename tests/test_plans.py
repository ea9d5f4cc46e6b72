"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators import keyed
from ledgerloom.operators.versions import current_postings
from ledgerloom.plans.feeds import body_lines, written_validation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_version_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(current_postings(spark.read.parquet(f"{data_dir}/posting_events.parquet")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_small_change_set_is_broadcast(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/positions.parquet")
    changes = spark.read.parquet(f"{data_dir}/position_changes.parquet")
    plan = _plan(keyed.apply_change_log(table, changes, ["status", "qty"], ["seq", "change_id"]))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_change_set_falls_back_to_a_shuffled_merge(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/positions.parquet")
    changes = spark.read.parquet(f"{data_dir}/position_changes.parquet")
    merged = keyed.apply_change_log(table, changes, ["status", "qty"], ["seq", "change_id"], broadcast_limit=0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "FullOuter" in _plan(merged)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_feed_landing_does_not_shuffle_lines(spark, scratch):
    # Made-up feed: header, two body lines, trailer.
    lines = spark.createDataFrame([("P_TRAN_20260105_1.dat", i + 1, t) for i, t in
                                   enumerate(["HDR", "a", "b", "TRL|2"])], "file_name string, line_no bigint, line string")
    lines.write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    controls = spark.createDataFrame([], "file_name string, pp_code string, feed_code string, bus_date string, "
                                         "file_type string, delimiter string, header_count int, trailer_count int, "
                                         "declared_count bigint, count_adjust int, received_ts timestamp")
    v = written_validation(spark, lines, controls)
    body = body_lines(lines, v)
    plan = _plan(body)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning(file_name" not in plan
    assert sorted(r["line"] for r in body.collect()) == ["a", "b"]


def test_segment_summary_aggregates_before_joining(spark, data_dir):
    from ledgerloom.plans.postings import account_segment_summary

    plan = _plan(account_segment_summary(spark, data_dir))
    join_at = plan.find("Join")
    assert join_at > 0 and "HashAggregate(keys=[acct_key" in plan[join_at:]
