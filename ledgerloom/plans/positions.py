"""Position jobs: end-of-day loads, keyed reads and mutations of the position table.

The position table is keyed by ``rowkey`` = ``acct_key#posn_as_of_dt``. Change
batches (``position_changes``) carry upserts (U) and deletes (D) ordered per key
by ``seq``, ties broken by ``change_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.keys import joined_key
from ledgerloom.operators import keyed
from ledgerloom.operators.mapping import POSITION_MAPPING, Mapper, Mapping
from ledgerloom.operators.versions import CHANGE_ORDER, latest_per_key
from ledgerloom.plans.tables import read_table
from ledgerloom.session import new_work_dir, path_exists
from ledgerloom.sinks.slices import Slices, key_range, touched_slices, write_slices
from ledgerloom.streaming.batches import VersionedBatchWriter

# Cells of a position that change batches carry.
POSITION_VALUES = ("status", "qty", "mkt_val_cents", "note")


@dataclass
class LoadReport:
    """What a load wrote: the new table (read back), where, and how many input rows it read."""

    table: DataFrame
    path: str
    rows_read: int


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _write_and_read(spark: SparkSession, df: DataFrame, path: str, resort: bool = False) -> DataFrame:
    """Write a mutated keyed table (kept in its stored order) and read it back."""
    keyed.write_keyed(df, path, resort=resort)
    return spark.read.parquet(path)


def load_position_changes(spark: SparkSession, positions: DataFrame, changes: DataFrame,
                          out_path: str) -> LoadReport:
    """Apply a change log to the position table and write the new table to ``out_path``.

    ``out_path`` must be a new location: the table being read is never
    overwritten, so a failed load leaves it intact. A null row key fails the
    load.
    """
    if path_exists(spark, out_path):
        raise FileExistsError(f"{out_path} exists; a load always writes a new location")
    counted, obs = _counted(changes, "position_changes_read")
    new = keyed.apply_change_log(positions, counted, POSITION_VALUES, CHANGE_ORDER)
    table = _write_and_read(spark, new.select(*positions.columns), out_path)
    return LoadReport(table, out_path, int(obs.get.get("rows", 0)))


def eod_position_load(spark: SparkSession, data_dir: str, pp_code: str = "ALL",
                      bus_date: str = "EOD") -> DataFrame:
    """End-of-day load of all position changes into the position table; returns the new table."""
    out = f"{new_work_dir(spark, 'positions')}/pp_code={pp_code}/bus_date={bus_date}"
    report = load_position_changes(spark, read_table(spark, data_dir, "positions"),
                                   read_table(spark, data_dir, "position_changes"), out)
    return report.table


# -------------------------------------------------------------- keyed reads

# The caller schema of the position reads.
POSITION_READ_SCHEMA = T.StructType([
    T.StructField("rowkey", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("qty", T.LongType()), T.StructField("note", T.StringType())])

POSITION_FILTERS = (keyed.ColumnFilter("qty", ">", 0), keyed.ColumnFilter("status", "=", "open"))


def keyed_full_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position under the caller schema (rowkey, status, qty, note)."""
    return keyed.full_scan(read_table(spark, data_dir, "positions"), POSITION_READ_SCHEMA)


def keyed_filtered_scan(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Positions with qty > 0 and status 'open'; a null cell passes unless ``strict``."""
    t = read_table(spark, data_dir, "positions")
    return keyed.filtered_scan(t, POSITION_FILTERS, strict=strict).select("rowkey", "status", "qty")


def keyed_filtered_scan_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions with qty > 0 and status 'open'; a null cell fails."""
    return keyed_filtered_scan(spark, data_dir, strict=True)


def keyed_prefix_scan(spark: SparkSession, data_dir: str, prefix: str = "0010") -> DataFrame:
    """Positions whose row key starts with a literal prefix."""
    return keyed.prefix_scan(read_table(spark, data_dir, "positions"), prefix)


def keyed_prefix_key_scan(spark: SparkSession, data_dir: str, prefix: str = "0010") -> DataFrame:
    """Only the row keys of the positions under a literal prefix."""
    return keyed.prefix_key_scan(read_table(spark, data_dir, "positions"), prefix)


def schema_on_read_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions projected onto a caller schema: the key in any case, other names exactly."""
    schema = T.StructType([
        T.StructField("ROWKEY", T.StringType()), T.StructField("status", T.StringType()),
        T.StructField("Qty", T.LongType()), T.StructField("other", T.LongType())])
    return keyed.project(read_table(spark, data_dir, "positions"), schema)


def _probes(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "probes").where(F.col("probe_kind") == kind)


def bulk_key_lookup(spark: SparkSession, data_dir: str, keep_misses: bool = True) -> DataFrame:
    """One row per KEY probe, repeats included; a miss is an all-null row unless ``keep_misses`` is off."""
    return keyed.lookup_keys(read_table(spark, data_dir, "positions"),
                             _probes(spark, data_dir, "KEY"), "probe", keep_misses=keep_misses)


def bulk_key_lookup_hits_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positions of the KEY probes that exist, once per probe."""
    return bulk_key_lookup(spark, data_dir, keep_misses=False)


def prefix_set_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position under each PREFIX probe; repeated and overlapping probes repeat rows."""
    return keyed.prefix_join(read_table(spark, data_dir, "positions"),
                             _probes(spark, data_dir, "PREFIX"), "probe")


def prefix_value_join(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Positions under each PREFIX probe whose status equals the probe's or is absent."""
    probes = _probes(spark, data_dir, "PREFIX").where(F.col("status").isNotNull())
    return keyed.prefix_join(read_table(spark, data_dir, "positions"), probes, "probe",
                             value_col="status", strict=strict)


# ---------------------------------------------------------------- mutations

def _upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "position_changes").where(F.col("op") == "U")


def _mutate(spark: SparkSession, data_dir: str, label: str, fn) -> LoadReport:
    positions = read_table(spark, data_dir, "positions")
    counted, obs = _counted(_upserts(spark, data_dir), f"{label}_rows")
    out = new_work_dir(spark, label)
    table = _write_and_read(spark, fn(positions, counted).select(*positions.columns), out)
    return LoadReport(table, out, int(obs.get.get("rows", 0)))


def keyed_put_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the upserts of the change table; a null keeps the stored value."""
    return _mutate(spark, data_dir, "put_merge", lambda t, c: keyed.put_merge(
        t, c, POSITION_VALUES, CHANGE_ORDER)).table


def keyed_column_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest change per key; a null erases the stored cell."""
    return _mutate(spark, data_dir, "column_upsert", lambda t, c: keyed.column_upsert(
        t, c, POSITION_VALUES, CHANGE_ORDER)).table


def keyed_row_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace changed rows whole; columns the changes lack become null."""
    return _mutate(spark, data_dir, "row_replace", lambda t, c: keyed.row_replace(
        t, c, POSITION_VALUES, CHANGE_ORDER)).table


def delete_by_key(spark: SparkSession, positions: DataFrame, keys: DataFrame, out_path: str) -> LoadReport:
    """Delete the listed keys into a new table; the report counts the keys given, repeats included."""
    counted, obs = _counted(keys, "deleted_keys_given")
    table = _write_and_read(spark, keyed.delete_keys(positions, counted), out_path)
    return LoadReport(table, out_path, int(obs.get.get("rows", 0)))


def keyed_delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the keys of the change table's delete rows."""
    keys = read_table(spark, data_dir, "position_changes").where(F.col("op") == "D").select("rowkey")
    return delete_by_key(spark, read_table(spark, data_dir, "positions"), keys,
                         new_work_dir(spark, "delete_by_key")).table


# ------------------------------------------------------------- change batches

def compact_changes(changes: DataFrame) -> DataFrame:
    """The last change per (batch, row key), repeats dropped."""
    return latest_per_key(changes, ["batch_id", "rowkey"], CHANGE_ORDER)


def position_change_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last change per (batch, row key), repeats dropped."""
    return compact_changes(read_table(spark, data_dir, "position_changes"))


def replay_batches(spark: SparkSession, positions: DataFrame, changes: DataFrame,
                   root: str) -> DataFrame:
    """Apply change batches in ascending ``batch_id`` order, each on the table the last one left.

    Each batch's table goes to its own attempt folder under
    ``<root>/batch_id=<n>`` with a commit marker once complete. A rerun with
    the same ``root`` skips committed batches and resumes at the first batch
    without a marker; nothing is overwritten. Returns one row per batch:
    ``batch_id``, ``n_rows`` and ``qty_total`` of the table after it, measured
    by an observation while the table is written (no extra pass).
    """
    measured: dict[int, tuple] = {}

    def step(prev, batch, batch_id, write) -> None:
        base = prev["positions"] if prev else positions
        new = keyed.apply_change_log(base, batch, POSITION_VALUES, CHANGE_ORDER).select(*positions.columns)
        obs = Observation(f"replay_batch_{batch_id}")
        new = new.observe(obs, F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("qty"))
        write("positions", new.sortWithinPartitions("rowkey"))
        measured[batch_id] = (obs.get.get("rows", 0), obs.get.get("qty"))

    writer = VersionedBatchWriter(spark, root, ["positions"], step)
    batch_ids = [r[0] for r in changes.select("batch_id").distinct().orderBy("batch_id").collect()]
    stats = []
    for b in batch_ids:
        writer(changes.where(F.col("batch_id") == b), b)
        if b not in measured:
            t = writer.latest(before=b + 1)["positions"]
            s = t.agg(F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("qty")).first()
            measured[b] = (s["rows"], s["qty"])
        stats.append((b, *measured[b]))
    return spark.createDataFrame(stats, "batch_id bigint, n_rows bigint, qty_total bigint")


def position_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change batches in order from the stored positions; report rows and qty after each."""
    return replay_batches(spark, read_table(spark, data_dir, "positions"),
                          read_table(spark, data_dir, "position_changes"),
                          new_work_dir(spark, "position_replay"))


def fold_corrections(spark: SparkSession, stored: Slices, corrections: DataFrame, path: str) -> Slices:
    """Fold corrections into a position table kept by key range; only touched ranges are read and rewritten."""
    touched = touched_slices(corrections, key_range())
    part = stored.read(spark, touched)
    new = keyed.apply_change_log(part, corrections, POSITION_VALUES, ("seq", "correction_id"))
    return write_slices(new.select(*part.columns), key_range(), path, stored, touched, ("rowkey",))


def keyed_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the position corrections into the position table; report each key range before and after."""
    out = new_work_dir(spark, "compaction")
    corrections = read_table(spark, data_dir, "position_corrections")
    old = write_slices(read_table(spark, data_dir, "positions"), key_range(), f"{out}/stored", sort_by=("rowkey",))
    new = fold_corrections(spark, old, corrections, f"{out}/folded")

    def count(rows: DataFrame, name: str, *more: F.Column) -> DataFrame:
        return rows.groupBy(F.substring("rowkey", 1, 3).alias("key_range")).agg(F.count(F.lit(1)).alias(name), *more)

    counted = [count(corrections.distinct(), "n_changes"), count(old.read(spark), "n_before"),
               count(new.read(spark), "n_after", F.sum("qty").alias("qty_total"))]
    changes, before, after = counted
    both = changes.join(before, "key_range", "full").join(after, "key_range", "full")
    n = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("n_changes", "n_before", "n_after")}
    return both.select("key_range", F.col("n_changes").isNotNull().alias("touched"), *n.values(), "qty_total")


# ------------------------------------------------------------------ mapping

def mapped_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-named mapped columns of positions, in registration order."""
    return POSITION_MAPPING.select_long(read_table(spark, data_dir, "positions"))


def short_to_long_rename(feed: DataFrame) -> DataFrame:
    """Rename a short-named position feed (akey, posndt) to the long, typed names."""
    return POSITION_MAPPING.short_to_long(feed)


# Every position column, registered in table order with its declared type.
POSITION_TABLE_MAPPING = Mapping()
for _name, _type in [("rowkey", T.StringType()), ("acct_key", T.StringType()),
                     ("posn_as_of_dt", T.LongType()), ("product_code", T.StringType()),
                     ("qty", T.LongType()), ("mkt_val_cents", T.LongType()),
                     ("ccy", T.StringType()), ("status", T.StringType()), ("note", T.StringType())]:
    POSITION_TABLE_MAPPING.register(Mapper(_name, _type))


def select_by_type(spark: SparkSession, data_dir: str, exclude: bool = False) -> DataFrame:
    """The mapped position columns declared bigint (or, with ``exclude``, all others)."""
    return POSITION_TABLE_MAPPING.select_by_type(read_table(spark, data_dir, "positions"),
                                                 T.LongType(), exclude=exclude)


# ------------------------------------------------------- daily position feed

DAILY_POSITION_SCHEMA = T.StructType([
    T.StructField("rowkey", T.StringType()), T.StructField("acct_key", T.StringType()),
    T.StructField("posn_as_of_dt", T.LongType()), T.StructField("event_type", T.StringType()),
    T.StructField("amt_cents", T.LongType())])


def put_daily_positions(table: DataFrame, feed: DataFrame) -> DataFrame:
    """Put a daily position feed (acct_key, posn_as_of_dt, event_type, amt_cents, seq).

    The row key is ``acct_key#posn_as_of_dt``; a row lacking either part has
    no key and is not loaded. The latest row by ``seq`` sets event_type;
    amt_cents keeps its last non-null value.
    """
    keyed_feed = feed.withColumn("rowkey", joined_key("acct_key", "posn_as_of_dt")).where(
        F.col("rowkey").isNotNull())
    return keyed.put_merge(table, keyed_feed, ["amt_cents"], ["seq"],
                           replace_cols=["acct_key", "posn_as_of_dt", "event_type"])


def load_daily_positions(spark: SparkSession, base: DataFrame, corrections: DataFrame,
                         prefix: str) -> DataFrame:
    """Load a base batch, then a correction batch, into a new keyed table; scan one key prefix."""
    root = new_work_dir(spark, "daily_positions")
    empty = spark.createDataFrame([], DAILY_POSITION_SCHEMA)
    keyed.write_keyed(put_daily_positions(empty, base).select(*DAILY_POSITION_SCHEMA.names), f"{root}/base")
    after_base = spark.read.parquet(f"{root}/base")
    keyed.write_keyed(put_daily_positions(after_base, corrections).select(*DAILY_POSITION_SCHEMA.names),
                      f"{root}/corrected")
    return keyed.prefix_scan(spark.read.parquet(f"{root}/corrected"), prefix)
