"""FX fixings: the daily rate load chain, carry-forward and US dollar conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_dd_mmm_yy, utc_midnight_epoch
from ledgerloom.operators.pipeline import Chain, Load, Transform
from ledgerloom.operators.versions import latest_per_key
from ledgerloom.plans.postings import valid_transactions
from ledgerloom.plans.tables import read_table
from ledgerloom.session import new_work_dir

FX_BATCH_ID = 100
PAIR = ["base_ccy", "quote_ccy"]


def published_rates(fx: DataFrame) -> DataFrame:
    """One rate per pair and day: the latest published non-null one (ties: larger rate_id)."""
    rated = fx.where(F.col("rate").isNotNull()).withColumn("rate_dt", parse_dd_mmm_yy("rate_date"))
    return latest_per_key(rated, [*PAIR, "rate_dt"], ["published_ts", "rate_id"])


def fx_transform(fx: DataFrame, batch_id: int) -> DataFrame:
    """Keep one published rate per pair and day, with the date read and its epoch, tagged with the batch id."""
    return published_rates(fx).select(
        *PAIR, "rate_dt", utc_midnight_epoch("rate_dt").alias("rate_epoch"), "rate", "published_ts",
        F.lit(batch_id).cast("long").alias("batch_id"))


def _parquet_sink(path: str):
    def load(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return load


def fx_rate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fixings, land them raw, keep one rate per pair and day, land those too."""
    root = new_work_dir(spark, "fx_load")
    result = (Chain(lambda _b: read_table(spark, data_dir, "fx_rates"), FX_BATCH_ID)
              .then(Load(_parquet_sink(f"{root}/raw")))
              .then(Transform(fx_transform))
              .then(Load(_parquet_sink(f"{root}/rates")))
              .run())
    cols = [*PAIR, "rate_dt", "rate_epoch", "rate", "published_ts", "batch_id"]
    return spark.read.parquet(f"{root}/rates/batch_id={result.batch_id}").select(*cols)


def _as_of(days: DataFrame, rates: DataFrame, keys: list[str], day: str) -> DataFrame:
    """For each (keys, day) row, the latest rate on or before that day, carried forward.

    Days and rates are unioned and ordered per key; a day takes the last rate
    seen so far. Both inputs are small (days x currencies), never transactions.
    """
    d = days.select(*keys, F.col(day).alias("_d"), F.lit(1).alias("_is_day"),
                    F.lit(None).cast("struct<rate_dt: date, rate: double>").alias("_r"))
    r = rates.select(*keys, F.col("rate_dt").alias("_d"), F.lit(0).alias("_is_day"),
                     F.struct("rate_dt", "rate").alias("_r"))
    w = Window.partitionBy(*keys).orderBy("_d", "_is_day").rowsBetween(Window.unboundedPreceding, 0)
    u = d.unionByName(r).withColumn("_last", F.last("_r", ignorenulls=True).over(w))
    return u.where(F.col("_is_day") == 1).select(*keys, F.col("_d").alias(day), "_last")


def carry_forward(rates: DataFrame) -> DataFrame:
    """Every Monday-to-Friday day of each pair's span, with the latest rate on or before it."""
    span = rates.groupBy(*PAIR).agg(F.min("rate_dt").alias("_lo"), F.max("rate_dt").alias("_hi"))
    days = span.select(*PAIR, F.explode(F.sequence("_lo", "_hi")).alias("rate_dt")).where(
        F.dayofweek("rate_dt").between(2, 6))
    filled = _as_of(days, rates.select(*PAIR, "rate_dt", "rate"), PAIR, "rate_dt")
    return filled.select(*PAIR, "rate_dt", F.col("_last.rate").alias("rate"),
                         (F.col("_last.rate_dt") < F.col("rate_dt")).alias("carried"))


def fx_rate_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekday of each pair's span with the latest rate on or before it."""
    rates = published_rates(read_table(spark, data_dir, "fx_rates")).where(F.col("rate_dt").isNotNull())
    return carry_forward(rates)


def usd_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily postings in US dollars at the day's fixing, the latest earlier one carried forward.

    Transactions are first summed per (day, currency), so the rate lookup joins
    a days x currencies table, never the transactions themselves.
    """
    t = valid_transactions(read_table(spark, data_dir, "posting_events")).where(
        F.col("amount_cents").isNotNull() & F.col("ccy").isNotNull())
    per_ccy = t.groupBy("bus_dt", "ccy").agg(F.count(F.lit(1)).alias("n"), F.sum("amount_cents").alias("cents"))
    rates = (published_rates(read_table(spark, data_dir, "fx_rates"))
             .where((F.col("quote_ccy") == "USD") & F.col("rate_dt").isNotNull())
             .select(F.col("base_ccy").alias("ccy"), "rate_dt", "rate"))
    looked = _as_of(per_ccy.select("ccy", "bus_dt"), rates, ["ccy"], "bus_dt")
    j = per_ccy.join(looked, ["ccy", "bus_dt"], "left")
    rate = F.when(F.col("ccy") == "USD", F.lit(1.0)).otherwise(F.col("_last.rate"))
    return j.groupBy("bus_dt").agg(
        F.sum("n").cast("long").alias("n_txn"),
        F.sum(F.when(rate.isNull(), F.col("n")).otherwise(0)).cast("long").alias("n_unconverted"),
        F.sum(F.col("cents") * rate / 100).alias("usd_total"))
