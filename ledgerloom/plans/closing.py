"""Period-end jobs: restating closed business days and explaining position changes."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.versions import current_postings
from ledgerloom.plans.postings import transaction_rows, valid_transactions
from ledgerloom.plans.tables import read_table
from ledgerloom.session import new_work_dir
from ledgerloom.sinks.partitions import replace_table_partitions

CLOSING_TIME = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _daily(transactions: DataFrame, label: str) -> DataFrame:
    return transactions.groupBy("bus_dt").agg(F.count(F.lit(1)).alias(f"n_{label}"),
                                              F.sum("amount_cents").alias(f"{label}_cents"))


def restate_days(spark: SparkSession, postings: DataFrame, table: str, closed_at: dt.datetime,
                 out_dir: str) -> DataFrame:
    """Replace the closed days of ``table`` that messages received since ``closed_at`` changed.

    ``table`` is a catalog table of transactions partitioned by ``bus_dt``, as of the closing
    time. A transaction changed if its current message arrived later; its old and its new day
    are then restated, all other partitions stay as they are. Returns one row per restated
    day with its count and amount before and after.
    """
    late = F.coalesce(F.col("ingest_ts") >= F.lit(closed_at), F.lit(True)).alias("_late")
    transaction_rows(current_postings(postings), late).write.parquet(f"{out_dir}/current")
    now = spark.read.parquet(f"{out_dir}/current")
    before = spark.table(table)
    changed = now.where("_late").select("txn_id", "bus_dt")
    days = (changed.select("bus_dt").unionByName(before.join(changed, "txn_id", "left_semi").select("bus_dt"))
            .where(F.col("bus_dt") < F.lit(closed_at.date())).distinct())
    days.write.parquet(f"{out_dir}/days")
    days = spark.read.parquet(f"{out_dir}/days")
    after = now.join(days, "bus_dt", "left_semi").select(*before.columns)
    report = (days.join(_daily(before.join(days, "bus_dt", "left_semi"), "before"), "bus_dt", "left")
              .join(_daily(after, "after"), "bus_dt", "left")
              .select("bus_dt", F.coalesce("n_before", F.lit(0)).alias("n_before"),
                      F.coalesce("n_after", F.lit(0)).alias("n_after"), "before_cents", "after_cents"))
    report.write.parquet(f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    replace_table_partitions(spark, after, table)
    for row in report.where("n_after = 0").select("bus_dt").collect():
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (bus_dt = DATE'{row.bus_dt}')")
    return report


def business_day_restatement(spark: SparkSession, data_dir: str, closed_at: dt.datetime = CLOSING_TIME) -> DataFrame:
    """Close the books at ``closed_at``, then restate the days that later postings changed."""
    postings = read_table(spark, data_dir, "posting_events")
    out, table = new_work_dir(spark, "restatement"), f"closed_transactions_{uuid.uuid4().hex}"
    (valid_transactions(postings.where(F.col("ingest_ts") < F.lit(closed_at))).repartition("bus_dt")
     .write.partitionBy("bus_dt").option("path", f"{out}/table").saveAsTable(table))
    return restate_days(spark, postings, table, closed_at, out)


def position_breaks(positions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each position's change in value since the one before it, and what transactions explain of it.

    Positions follow each other per account and currency. Transactions are first summed per
    day, then running totals at both positions give the amount posted in between, so an account
    with very many transactions costs one row per day.
    """
    keys = ["acct_key", "ccy"]
    daily = transactions.groupBy(*keys, F.col("bus_dt").alias("_day")).agg(F.sum("amount_cents").alias("_cents"))
    day = F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(F.col("posn_as_of_dt") / 86400).cast("int"))
    held = positions.select(*keys, day.alias("_day"), "rowkey", "posn_as_of_dt", "mkt_val_cents")
    to_date = Window.partitionBy(*keys).orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_order = Window.partitionBy(*keys).orderBy("posn_as_of_dt", "rowkey")
    posted = F.coalesce(F.sum("_cents").over(to_date), F.lit(0))
    both = held.unionByName(daily, allowMissingColumns=True).withColumn("_posted", posted)
    change = F.col("mkt_val_cents") - F.lag("mkt_val_cents").over(in_order)
    return (both.where(F.col("rowkey").isNotNull())
            .select("rowkey", F.lag("rowkey").over(in_order).alias("prev_rowkey"), change.alias("change_cents"),
                    (F.col("_posted") - F.lag("_posted").over(in_order)).alias("posted_cents"))
            .where(F.col("prev_rowkey").isNotNull())
            .withColumn("unexplained_cents", F.col("change_cents") - F.col("posted_cents")))


def position_break_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the transactions between two positions of an account leave unexplained."""
    return position_breaks(read_table(spark, data_dir, "positions"),
                           valid_transactions(read_table(spark, data_dir, "posting_events")))
