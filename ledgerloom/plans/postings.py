"""Posting-stream jobs: the keyed transaction table, its index, and reports over postings.

``posting_events`` is an intraday message stream: redelivered messages repeat
a row exactly, and corrections re-send a transaction (same ``txn_id``) with a
higher ``seq``. The current version of a transaction is its highest ``seq``,
ties broken by later ``ingest_ts``, then larger ``event_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_text_to_epoch, parse_dd_mmm_yy, utc_midnight_epoch
from ledgerloom.functions.keys import joined_key, padded_key
from ledgerloom.operators import keyed
from ledgerloom.operators.routing import DomainSpec, SourceSpec, run_domain, write_routed
from ledgerloom.operators.versions import current_postings, distinct_messages, top_per_group
from ledgerloom.plans.tables import read_table
from ledgerloom.session import new_work_dir
from ledgerloom.sinks.files import count_data_files, size_estimate, write_sized_parquet
from ledgerloom.sinks.partitions import partition_paths

ACCT_KEY_PATTERN = r"^[0-9]{13}\z"


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


# ------------------------------------------------------- transaction table

def transaction_rows(current: DataFrame, *more: Column) -> DataFrame:
    """Current posting versions shaped as keyed transaction rows, ``bus_dt`` parsed; ``more`` columns follow."""
    return current.select(
        joined_key("acct_key", "txn_id").alias("rowkey"), "acct_key", "txn_id",
        parse_dd_mmm_yy("bus_date").alias("bus_dt"),
        F.upper(F.trim(F.col("txn_type"))).alias("txn_type"),
        "amount_cents", "ccy", "channel", "seq", "event_ts", *more)


def valid_transactions(postings: DataFrame) -> DataFrame:
    """Current versions whose business date reads, as keyed transaction rows."""
    return transaction_rows(current_postings(postings)).where(F.col("bus_dt").isNotNull())


@dataclass
class TransactionLoad:
    table: DataFrame
    path: str
    error_path: str
    rows_read: int


def load_transactions(spark: SparkSession, postings: DataFrame, out_dir: str) -> TransactionLoad:
    """Load postings into the keyed transaction table at ``<out_dir>/transactions``.

    Current versions with an unreadable business date go to
    ``<out_dir>/transaction_errors`` with their original text. Loading the same
    input again gives the same table.
    """
    obs = Observation("postings_read")
    counted = postings.observe(obs, F.count(F.lit(1)).alias("rows"))
    current = current_postings(counted)
    shaped = current.select("*", parse_dd_mmm_yy("bus_date").alias("_bus_dt"))
    shaped = shaped.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        main = transaction_rows(shaped.where(F.col("_bus_dt").isNotNull()))
        path, err_path = f"{out_dir}/transactions", f"{out_dir}/transaction_errors"
        keyed.write_keyed(main, path)
        shaped.where(F.col("_bus_dt").isNull()).drop("_bus_dt").write.parquet(err_path)
    finally:
        shaped.unpersist()
    return TransactionLoad(spark.read.parquet(path), path, err_path, int(obs.get.get("rows", 0)))


def eod_transaction_load(spark: SparkSession, data_dir: str, pp_code: str = "ALL",
                         bus_date: str = "EOD") -> DataFrame:
    """End-of-day load of postings into the keyed transaction table, for a processing code and date."""
    out = f"{new_work_dir(spark, 'transactions')}/pp_code={pp_code}/bus_date={bus_date}"
    return load_transactions(spark, read_table(spark, data_dir, "posting_events"), out).table


def build_transaction_index(transactions: DataFrame) -> DataFrame:
    """Account-by-day index: the sorted transaction ids of each account and business day."""
    return (transactions.groupBy("acct_key", "bus_dt")
            .agg(F.count(F.lit(1)).alias("n_txn"),
                 F.array_sort(F.collect_set("txn_id")).alias("txn_ids"))
            .select(joined_key(F.col("acct_key"), utc_midnight_epoch("bus_dt")).alias("index_key"),
                    "acct_key", "bus_dt", "n_txn", "txn_ids"))


def transaction_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction table, then write its index as a keyed table beside it."""
    load = load_transactions(spark, read_table(spark, data_dir, "posting_events"),
                             new_work_dir(spark, "transactions"))
    index_path = load.path + "_index"
    keyed.write_keyed(build_transaction_index(load.table), index_path, key="index_key")
    return spark.read.parquet(index_path)


def transactions_by_index(requests: DataFrame, index: DataFrame, transactions: DataFrame) -> DataFrame:
    """The transactions of each requested account and day (``probe`` is an index key).

    The index names the row keys to fetch, so the transaction table is cut down to those
    before it meets the requests. A request that finds nothing gives one row of nulls.
    """
    listed = keyed.lookup_rows(index, requests.select("probe"), "probe", key="index_key")
    wanted = listed.select("index_key", F.explode("txn_ids").alias("_id"), "acct_key").select(
        "index_key", joined_key("acct_key", "_id").alias("_rowkey"))
    rows = keyed.lookup_rows(transactions, wanted, "_rowkey")
    found = wanted.join(rows, wanted["_rowkey"] == rows["rowkey"]).select(
        "index_key", "txn_id", "txn_type", "amount_cents", "ccy", "event_ts")
    return requests.join(found, requests["probe"] == found["index_key"], "left").select(
        "probe_id", "probe", "txn_id", "txn_type", "amount_cents", "ccy", "event_ts")


def indexed_transaction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the transactions of each KEY probe's account and day through the stored index."""
    load = load_transactions(spark, read_table(spark, data_dir, "posting_events"), new_work_dir(spark, "transactions"))
    keyed.write_keyed(build_transaction_index(load.table), load.path + "_index", key="index_key")
    requests = read_table(spark, data_dir, "probes").where(F.col("probe_kind") == "KEY").select("probe_id", "probe")
    return transactions_by_index(requests, spark.read.parquet(load.path + "_index"), load.table)


def posting_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every transaction, all columns unchanged."""
    return current_postings(read_table(spark, data_dir, "posting_events"))


# -------------------------------------------------------------- reports

def daily_account_net_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net, debit and credit cents per account, business day and currency."""
    t = valid_transactions(read_table(spark, data_dir, "posting_events"))
    amt = F.col("amount_cents")
    return t.groupBy("acct_key", "bus_dt", "ccy").agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum(amt).alias("net_cents"),
        F.coalesce(F.sum(F.when(amt < 0, amt)), F.lit(0)).cast("long").alias("debit_cents"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast("long").alias("credit_cents"))


def running_balance(txns: DataFrame, groups: list[str], ts: str, tie: str, amount: str,
                    block_seconds: int = 3600) -> DataFrame:
    """Running sum of ``amount`` per group in (``ts``, ``tie``) order, without one task per group.

    Rows are cut into time blocks of ``block_seconds``. A running sum and the
    block total are taken in one window pass per (group, block); block totals
    are summed cumulatively per group over the small block table; each row
    adds its block's offset. A group holding a third of all rows still spreads
    over many tasks, and the rows are shuffled once.
    """
    block = F.floor(F.unix_micros(F.col(ts)) / (block_seconds * 1_000_000))
    keys = [*groups, "_block"]
    inner = Window.partitionBy(*keys).orderBy(ts, tie).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    b = (txns.withColumn("_block", block)
         .withColumn("_in_block", F.sum(amount).over(inner))
         .withColumn("_block_total", F.sum(amount).over(whole)))
    totals = b.groupBy(*keys).agg(F.max("_block_total").alias("_block_total"))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_block_total").over(before), F.lit(0)))
    offsets = offsets.select(*[F.col(k).alias(f"_o{k}") for k in keys], "_offset")
    cond = None
    for k in keys:
        c = b[k].eqNullSafe(offsets[f"_o{k}"])
        cond = c if cond is None else cond & c
    out = b.join(offsets, cond, "inner")
    return out.withColumn("running", F.col("_offset") + F.col("_in_block"))


def running_account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance per account and currency after every transaction, in posting-time order."""
    cur = current_postings(read_table(spark, data_dir, "posting_events"))
    t = cur.where(F.col("amount_cents").isNotNull()).select(
        "txn_id", "acct_key", "ccy", "event_ts", "amount_cents")
    out = running_balance(t, ["acct_key", "ccy"], "event_ts", "txn_id", "amount_cents")
    return out.select("txn_id", "acct_key", "ccy", "event_ts", "amount_cents",
                      F.col("running").cast("long").alias("running_cents"))


def late_posting_report(spark: SparkSession, data_dir: str, late_seconds: int = 86400) -> DataFrame:
    """Messages received more than ``late_seconds`` after they were posted."""
    pe = read_table(spark, data_dir, "posting_events")
    lag_us = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    late = pe.where(lag_us > late_seconds * 1_000_000)
    return distinct_messages(late).select(
        "event_id", "txn_id", "seq", "acct_key", "event_ts", "ingest_ts",
        F.floor(lag_us / 1_000_000).cast("long").alias("late_seconds"))


def hourly_posting_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message counts and amounts per UTC posting hour and channel."""
    pe = distinct_messages(read_table(spark, data_dir, "posting_events").select(
        "event_id", "event_ts", "channel", "amount_cents"))
    return pe.groupBy(utc_hour(F.col("event_ts")).alias("hour"), "channel").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("amount_cents").alias("amount_cents"))


def approx_distinct_accounts_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ distinct accounts per business day.

    ``rsd`` 1.5% gives 2^13 registers (standard error about 1.15%), so a 5%
    error is over four standard errors away on every day, while each partial
    aggregate stays a few kilobytes per day. No (day, account) pair is shuffled.
    """
    pe = read_table(spark, data_dir, "posting_events")
    d = pe.select(parse_dd_mmm_yy("bus_date").alias("bus_dt"), "acct_key").where(F.col("bus_dt").isNotNull())
    return d.groupBy("bus_dt").agg(F.approx_count_distinct("acct_key", rsd).cast("double").alias("approx_accounts"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 99th percentile amount per transaction type; rank error about 1/accuracy of n."""
    pe = distinct_messages(read_table(spark, data_dir, "posting_events").select(
        "event_id", "txn_type", "amount_cents")).where(F.col("amount_cents").isNotNull())
    q = F.percentile_approx("amount_cents", [0.5, 0.99], accuracy)
    return (pe.groupBy(F.upper(F.trim(F.col("txn_type"))).alias("txn_type")).agg(q.alias("_q"))
            .select("txn_type", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p99")))


def top_accounts_by_turnover(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest US dollar turnover on each business day."""
    t = valid_transactions(read_table(spark, data_dir, "posting_events"))
    usd = t.where((F.col("ccy") == "USD") & F.col("amount_cents").isNotNull())
    turnover = usd.groupBy("bus_dt", "acct_key").agg(F.sum(F.abs("amount_cents")).alias("turnover_cents"))
    top = top_per_group(turnover, ["bus_dt"], [F.desc("turnover_cents"), F.asc("acct_key")], k)
    return top.select("bus_dt", F.col("rank").cast("int").alias("rank"), "acct_key", "turnover_cents")


def account_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting volume by account region, product and currency.

    Transactions are first summed per (account, currency), so the join to the
    account master sees one row per account and currency: the hot account
    costs one row, not a third of the stream.
    """
    cur = current_postings(read_table(spark, data_dir, "posting_events"))
    per_acct = cur.groupBy("acct_key", "ccy").agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum("amount_cents").alias("total_cents"))
    accounts = read_table(spark, data_dir, "accounts").select("acct_key", "region", "product_code")
    j = per_acct.join(accounts, "acct_key", "left")
    return j.groupBy("region", "product_code", "ccy").agg(
        F.sum("n_txn").cast("long").alias("n_txn"), F.countDistinct("acct_key").alias("n_accounts"),
        F.sum("total_cents").cast("long").alias("total_cents"))


def dormant_account_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions booked to dormant or closed accounts."""
    cur = current_postings(read_table(spark, data_dir, "posting_events"))
    quiet = (read_table(spark, data_dir, "accounts").where(F.col("status").isin("DORMANT", "CLOSED"))
             .select("acct_key", "status"))
    return cur.join(quiet, "acct_key", "inner").select("txn_id", "acct_key", "status", "bus_date", "amount_cents")


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct messages, redeliveries and corrections per source partition."""
    pe = read_table(spark, data_dir, "posting_events")
    per_msg = pe.groupBy("src_partition", "event_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("seq").alias("_seq"))
    return per_msg.groupBy("src_partition").agg(
        F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_events"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("n_redelivered"),
        F.count(F.when(F.col("_seq") > 1, True)).alias("n_corrections"))


# --------------------------------------------------- dates, keys, routing

def date_to_epoch(spark: SparkSession, data_dir: str, zone: str = "America/New_York") -> DataFrame:
    """Each distinct business-date text with the epoch second its day starts in ``zone``."""
    texts = read_table(spark, data_dir, "posting_events").select("bus_date").where(
        F.col("bus_date").isNotNull()).distinct()
    return texts.select("bus_date", date_text_to_epoch("bus_date", zone).alias("epoch_seconds"))


TRANSACTION_KEY_PARTS = (("acct_key", 13), ("txn_id", 19))


def derive_row_keys(postings: DataFrame) -> tuple[DataFrame, Observation]:
    """Padded transaction row keys; the observation counts rejected rows once an action runs."""
    obs = Observation("rejected_row_keys")
    out = postings.select("event_id", padded_key(TRANSACTION_KEY_PARTS).alias("rowkey"))
    return out.observe(obs, F.count(F.when(F.col("rowkey").isNull(), True)).alias("rejected")), obs


def row_key_derivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The padded transaction row key of every posting; null where a part is null or too wide."""
    return derive_row_keys(read_table(spark, data_dir, "posting_events"))[0]


def transaction_main_rule() -> Column:
    """A posting goes to the main table when its key is 13 digits, it has an amount and its date reads."""
    return (F.col("acct_key").rlike(ACCT_KEY_PATTERN) & F.col("amount_cents").isNotNull()
            & parse_dd_mmm_yy("bus_date").isNotNull())


# The transaction domain: postings projected to the account key, routed to main or error.
TRANSACTION_DOMAIN = DomainSpec(
    "transaction", (SourceSpec("posting_events", ("event_id", "acct_key", "amount_cents", "bus_date")),),
    "position_main", "position_error", ("event_id", "acct_key"))


def transaction_domain_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every posting to position_main or position_error; both written in one pass."""
    routed = run_domain(TRANSACTION_DOMAIN, {"posting_events": read_table(spark, data_dir, "posting_events")},
                        lambda t: t["posting_events"], transaction_main_rule())
    out = new_work_dir(spark, "transaction_routing")
    write_routed(routed, out)
    return spark.read.parquet(out).select("event_id", "acct_key", "destination")


# ------------------------------------------------------- scans and sinks

def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posting table as stored."""
    return read_table(spark, data_dir, "posting_events")


def output_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posting table's printed size and the number of 256 MiB files it needs."""
    return size_estimate(read_table(spark, data_dir, "posting_events"))


def sized_parquet_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posting table as the estimated number of files; report files written and rows read back."""
    path = new_work_dir(spark, "sized_parquet")
    write_sized_parquet(read_table(spark, data_dir, "posting_events"), path)
    written = count_data_files(spark, path)
    n_rows = spark.read.parquet(path).count()
    return spark.createDataFrame([(written, n_rows)], "n_files int, n_rows bigint")


def touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition paths (src_partition, channel) the correction rows of the posting table would write."""
    batch = read_table(spark, data_dir, "posting_events").where(F.col("seq") > 1)
    return partition_paths(batch, ["src_partition", "channel"])
