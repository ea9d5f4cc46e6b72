"""Feed files: validation against control records, splitting and landing of body lines.

A feed file arrives as lines (``file_name``, ``line_no``, ``line``), named
``PPCODE_FEED_YYYYMMDD_SEQ.dat``. It has ``header_count`` header lines,
body lines, and ``trailer_count`` trailer lines, the last one declaring the
body count (``TRL|n`` or ``TRL`` + digits). A control record per file may
override the counts, declare the expected body count and add an adjustment.

Everything is aggregation per file: a file's size never decides a task's size.
The only per-file ordering needed, finding the first and last few lines, uses a
grouped ``row_number() <= k`` that Spark limits before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import parse_yyyymmdd
from ledgerloom.functions.text import strip_one_cr
from ledgerloom.operators.versions import latest_per_key
from ledgerloom.plans.tables import read_table
from ledgerloom.sources.files import numbered_lines
from ledgerloom.session import new_work_dir

TRAILER_COUNT = r"^TRL\|?([0-9]+)\z"
OK = "OK"


def name_part(file_name, i: int) -> Column:
    """The ``i``-th (1-based) ``_``-separated part of a feed file name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_element_at(F.split(c, "_"), F.lit(i))


def latest_controls(controls: DataFrame) -> DataFrame:
    """Each file's control: the latest received; resent copies are identical."""
    return latest_per_key(controls, ["file_name"], ["received_ts"])


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing carriage return removed and empty lines dropped.

    A (file_name, line_no) pair identifies one line; a feed never delivers it
    twice, so no deduplicating shuffle is spent on it.
    """
    return (lines.select("file_name", "line_no", strip_one_cr("line").alias("line"))
            .where(F.col("line") != ""))


def file_parts(lines: DataFrame, controls: DataFrame) -> DataFrame:
    """Per file, in one aggregation pass over the lines: whether lines arrived, the
    non-empty line count, the last non-empty line, the first and last non-empty
    line numbers; then the file's latest control."""
    line = strip_one_cr("line")
    nonempty = line != ""
    stats = lines.groupBy("file_name").agg(
        F.lit(True).alias("_received"),
        F.count(F.when(nonempty, True)).alias("_n"),
        F.max_by(line, F.when(nonempty, F.col("line_no"))).alias("_last"),
        F.min(F.when(nonempty, F.col("line_no"))).alias("_first_no"),
        F.max(F.when(nonempty, F.col("line_no"))).alias("_last_no"))
    ctl = latest_controls(controls).select(
        "file_name", F.lit(True).alias("has_control"), "header_count", "trailer_count",
        "declared_count", "count_adjust")
    return stats.join(ctl, "file_name", "full_outer")


def validation_from_parts(files: DataFrame) -> DataFrame:
    """Statuses from per-file parts (see :func:`file_parts`); shared by batch and stream."""
    hc = F.coalesce(F.col("header_count"), F.lit(1))
    tc = F.coalesce(F.col("trailer_count"), F.lit(1))
    adj = F.coalesce(F.col("count_adjust"), F.lit(0))
    missing = F.col("_received").isNull()
    body = F.when(~missing, F.greatest(F.coalesce(F.col("_n"), F.lit(0)) - hc - tc, F.lit(0))).cast("long")
    trailer = F.regexp_extract(F.col("_last"), TRAILER_COUNT, 1)
    trailer_value = F.when(F.col("_last").rlike(TRAILER_COUNT), trailer.try_cast("long"))
    extra = [F.col(c).alias(n) for c, n in (("_first_no", "first_line_no"), ("_last_no", "last_line_no"))
             if c in files.columns]
    return files.select(
        "file_name", F.coalesce(F.col("has_control"), F.lit(False)).alias("has_control"),
        body.alias("body_count"), trailer_value.alias("trailer_value"),
        F.coalesce(F.col("declared_count").cast("long"), trailer_value).alias("expected"),
        hc.alias("header_count"), tc.alias("trailer_count"), adj.alias("count_adjust"),
        missing.alias("_missing"), *extra,
    ).withColumn("status", F.when(F.col("_missing"), "MISSING_FILE")
                 .when(F.col("expected").isNull(), "NO_COUNT")
                 .when(F.col("body_count") + F.col("count_adjust") == F.col("expected"), OK)
                 .otherwise("COUNT_MISMATCH")).drop("_missing")


def validate_files(lines: DataFrame, controls: DataFrame) -> DataFrame:
    """One row per file named by the lines or the controls.

    Columns: file_name, has_control, body_count, trailer_value, expected,
    status (MISSING_FILE, NO_COUNT, OK or COUNT_MISMATCH), plus the control
    fields used: header_count, trailer_count, count_adjust.
    """
    return validation_from_parts(file_parts(lines, controls))


VALIDATION_COLUMNS = ["file_name", "has_control", "body_count", "trailer_value", "expected", "status"]


def body_lines(lines: DataFrame, validation: DataFrame) -> DataFrame:
    """Body lines of the validated files: non-empty lines minus the first and last few.

    Returns file_name, line_no, line (carriage return removed, repeats kept).
    ``validation`` is a per-file table from :func:`validate_files`, best read
    back from where it was written so that it is broadcast against the lines.
    With at most one header and one trailer line per file (the usual case)
    the bounds are the first and last non-empty line numbers it already
    holds. Otherwise they come from the first and last ``k`` lines per file,
    ``k`` being the largest count, through a grouped limit before the shuffle.
    """
    clean = clean_lines(lines)
    k = validation.agg(F.max(F.greatest("header_count", "trailer_count"))).first()[0] or 1
    ends = validation.select("file_name", "header_count", "trailer_count", "first_line_no", "last_line_no")
    if k <= 1:
        bounds = ends.select(
            "file_name",
            F.when(F.col("header_count") <= 0, F.lit(0)).otherwise(F.col("first_line_no")).alias("_lo"),
            F.when(F.col("trailer_count") <= 0, F.lit(2**62)).otherwise(F.col("last_line_no")).alias("_hi"))
    else:
        first = Window.partitionBy("file_name").orderBy("line_no")
        last = Window.partitionBy("file_name").orderBy(F.desc("line_no"))
        heads = (clean.select("file_name", "line_no").withColumn("_r", F.row_number().over(first))
                 .where(F.col("_r") <= k).join(ends, "file_name")
                 .groupBy("file_name").agg(F.max(F.when(F.col("_r") == F.col("header_count"), F.col("line_no")))
                                           .alias("_head_end")))
        tails = (clean.select("file_name", "line_no").withColumn("_r", F.row_number().over(last))
                 .where(F.col("_r") <= k).join(ends, "file_name")
                 .groupBy("file_name").agg(F.max(F.when(F.col("_r") == F.col("trailer_count"), F.col("line_no")))
                                           .alias("_tail_start")))
        bounds = (ends.join(heads, "file_name", "left").join(tails, "file_name", "left")
                  .select("file_name",
                          F.when(F.col("header_count") <= 0, F.lit(0)).otherwise(F.col("_head_end")).alias("_lo"),
                          F.when(F.col("trailer_count") <= 0, F.lit(2**62))
                          .otherwise(F.col("_tail_start")).alias("_hi")))
    return (clean.join(bounds, "file_name")
            .where((F.col("line_no") > F.col("_lo")) & (F.col("line_no") < F.col("_hi")))
            .select("file_name", "line_no", "line"))


@dataclass
class FeedCheck:
    """A validation run: per-file results and where OK and failed files landed."""

    validation: DataFrame
    landed_path: str
    quarantine_path: str


def check_and_land(spark: SparkSession, lines: DataFrame, controls: DataFrame, out_dir: str) -> FeedCheck:
    """Validate files, land body lines of OK files by business date, quarantine the rest."""
    validation = written_validation(spark, lines, controls)
    ok = validation.where(F.col("status") == OK)
    landed = body_lines(lines, ok).withColumn("bus_date", name_part("file_name", 3))
    land_path, q_path = f"{out_dir}/landed", f"{out_dir}/quarantine"
    landed.hint("rebalance", "bus_date").write.partitionBy("bus_date").parquet(land_path)
    validation.where(F.col("status") != OK).select(*VALIDATION_COLUMNS).write.parquet(q_path)
    return FeedCheck(validation.select(*VALIDATION_COLUMNS), land_path, q_path)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Feed files as received (text, any line ends) as file_name, line_no, line.

    Line numbers come from each split's position in its file, so a large file
    is read by many tasks.
    """
    return numbered_lines(spark, path).select("file_name", "line_no", "line")


def feed_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every feed file against its control and trailer; land OK bodies, quarantine the rest."""
    return check_and_land(spark, read_table(spark, data_dir, "feed_lines"),
                          read_table(spark, data_dir, "feed_controls"),
                          new_work_dir(spark, "feed_validation")).validation


# ---------------------------------------------------------------- landing

AMOUNT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
SIGNED_INT = r"^[+-]?[0-9]+\z"

DELIMITED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("bus_date", T.StringType()), T.StructField("acct_key", T.StringType()),
    T.StructField("txn_date", T.DateType()), T.StructField("ref", T.StringType()),
    T.StructField("txn_type", T.StringType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("ccy", T.StringType()), T.StructField("narrative", T.StringType())])

FIXED_WIDTH_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("bus_date", T.StringType()), T.StructField("acct_key", T.StringType()),
    T.StructField("posn_dt", T.DateType()), T.StructField("qty", T.LongType()),
    T.StructField("mkt_val_cents", T.LongType()), T.StructField("ccy", T.StringType())])


def split_delimited(body: DataFrame, sep: str = "|") -> DataFrame:
    """Split delimited transaction lines into typed fields.

    ``_good`` says whether the line parsed; otherwise ``reason`` says why:
    FIELD_COUNT (not 7 fields), BAD_DATE or BAD_AMOUNT.
    """
    f = F.split(F.col("line"), "\\" + sep if sep in r"|.^$*+?()[]{}\\" else sep, -1)
    amount_text = F.get(f, 4)
    amount = F.when(amount_text.rlike(AMOUNT), amount_text.try_cast(T.DecimalType(18, 2)))
    txn_date = parse_yyyymmdd(F.get(f, 1))
    reason = (F.when(F.size(f) != 7, F.lit("FIELD_COUNT")).when(txn_date.isNull(), F.lit("BAD_DATE"))
              .when(amount.isNull(), F.lit("BAD_AMOUNT")))
    good = reason.isNull()
    ccy = F.get(f, 5)
    return body.select(
        "file_name", "line_no", name_part("file_name", 3).alias("bus_date"),
        F.get(f, 0).alias("acct_key"), txn_date.alias("txn_date"), F.get(f, 2).alias("ref"),
        F.get(f, 3).alias("txn_type"), amount.alias("amount"),
        F.when(ccy != "", ccy).alias("ccy"), F.get(f, 6).alias("narrative"),
        good.alias("_good"), reason.alias("reason"), "line")


def split_fixed_width(body: DataFrame) -> DataFrame:
    """Split 51-character position lines: key 1-13, date 14-21, qty 22-33, value 34-48, ccy 49-51.

    ``_good`` says whether the line parsed; otherwise ``reason`` says why:
    LENGTH, BAD_DATE or BAD_NUMBER.
    """
    line = F.col("line")
    qty_t = F.regexp_replace(F.substring(line, 22, 12), " ", "")
    val_t = F.regexp_replace(F.substring(line, 34, 15), " ", "")
    qty = F.when(qty_t.rlike(SIGNED_INT), qty_t.try_cast("long"))
    val = F.when(val_t.rlike(SIGNED_INT), val_t.try_cast("long"))
    posn_dt = parse_yyyymmdd(F.substring(line, 14, 8))
    reason = (F.when(F.length(line) != 51, F.lit("LENGTH")).when(posn_dt.isNull(), F.lit("BAD_DATE"))
              .when(qty.isNull() | val.isNull(), F.lit("BAD_NUMBER")))
    good = reason.isNull()
    return body.select(
        "file_name", "line_no", name_part("file_name", 3).alias("bus_date"),
        F.rtrim(F.substring(line, 1, 13)).alias("acct_key"), posn_dt.alias("posn_dt"),
        qty.alias("qty"), val.alias("mkt_val_cents"), F.substring(line, 49, 3).alias("ccy"),
        good.alias("_good"), reason.alias("reason"), "line")


def land_split(spark: SparkSession, split: DataFrame, schema: T.StructType, out_dir: str) -> DataFrame:
    """Write good rows partitioned by bus_date and bad lines to quarantine; return the good rows.

    The split lines are computed once and kept (memory, spilling to disk) for
    both writes.
    """
    good_path, bad_path = f"{out_dir}/landed", f"{out_dir}/quarantine"
    kept = split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (kept.where("_good").select(*schema.names).hint("rebalance", "bus_date")  # few files per date
         .write.partitionBy("bus_date").parquet(good_path))
        kept.where(~F.col("_good")).select("file_name", "line_no", "reason", "line").write.parquet(bad_path)
    finally:
        kept.unpersist()
    return spark.read.schema(schema).parquet(good_path).select(*schema.names)


def written_validation(spark: SparkSession, lines: DataFrame, controls: DataFrame) -> DataFrame:
    """Validate files and keep the per-file table as a written table (small, exact statistics)."""
    path = new_work_dir(spark, "feed_validation")
    validate_files(lines, controls).write.parquet(path)
    return spark.read.parquet(path)


def _validated_body(spark: SparkSession, data_dir: str, feeds: list[str],
                    validation: DataFrame | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, "feed_lines")
    if validation is None:
        validation = written_validation(spark, lines, read_table(spark, data_dir, "feed_controls"))
    ok = validation.where((F.col("status") == OK) & name_part("file_name", 2).isin(*feeds))
    return body_lines(lines.where(name_part("file_name", 2).isin(*feeds)), ok)


def delimited_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the body lines of OK transaction and FX feeds into typed fields and land them by business date."""
    body = _validated_body(spark, data_dir, ["TRAN", "FXRT"])
    return land_split(spark, split_delimited(body), DELIMITED_SCHEMA, new_work_dir(spark, "delimited_landing"))


def fixed_width_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the body lines of OK fixed-width position feeds into typed fields and land them by business date."""
    body = _validated_body(spark, data_dir, ["POSN"])
    return land_split(spark, split_fixed_width(body), FIXED_WIDTH_SCHEMA, new_work_dir(spark, "fixed_width_landing"))


# --------------------------------------------------------- reconciliation

def reconcile_controls(lines: DataFrame, controls: DataFrame) -> DataFrame:
    """Files announced by controls against files received, per processing code and business date."""
    announced = latest_controls(controls).select("file_name", "pp_code", "bus_date")
    received = lines.groupBy("file_name").agg(F.lit(1).alias("_x")).select(
        "file_name", name_part("file_name", 1).alias("pp_code"), name_part("file_name", 3).alias("bus_date"))
    a_flag = announced.join(received.select("file_name", F.lit(True).alias("_got")), "file_name", "left")
    r_flag = received.join(announced.select("file_name", F.lit(True).alias("_ann")), "file_name", "left")
    a = a_flag.groupBy(F.col("pp_code").alias("_a_pp"), F.col("bus_date").alias("_a_bd")).agg(
        F.count(F.lit(1)).alias("n_expected"), F.count(F.when(F.col("_got").isNull(), True)).alias("n_missing"))
    r = r_flag.groupBy(F.col("pp_code").alias("_r_pp"), F.col("bus_date").alias("_r_bd")).agg(
        F.count(F.lit(1)).alias("n_received"), F.count(F.when(F.col("_ann").isNull(), True)).alias("n_unexpected"))
    cond = F.col("_a_pp").eqNullSafe(F.col("_r_pp")) & F.col("_a_bd").eqNullSafe(F.col("_r_bd"))
    j = a.join(r, cond, "full_outer")
    z = F.lit(0).cast("long")
    return j.select(F.coalesce("_a_pp", "_r_pp").alias("pp_code"), F.coalesce("_a_bd", "_r_bd").alias("bus_date"),
                    F.coalesce("n_expected", z).alias("n_expected"), F.coalesce("n_received", z).alias("n_received"),
                    F.coalesce("n_missing", z).alias("n_missing"), F.coalesce("n_unexpected", z).alias("n_unexpected"))


def feed_control_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files announced by controls against files received, per processing code and business date."""
    return reconcile_controls(read_table(spark, data_dir, "feed_lines"), read_table(spark, data_dir, "feed_controls"))


def quarantine_report(split: DataFrame) -> DataFrame:
    """Quarantined body lines per file and reason."""
    return (split.where(~F.col("_good"))
            .groupBy("file_name", name_part("file_name", 2).alias("feed_code"), "reason")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def feed_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why body lines of validated feed files were quarantined, per file and reason."""
    validation = written_validation(spark, read_table(spark, data_dir, "feed_lines"),
                                    read_table(spark, data_dir, "feed_controls"))
    delimited = split_delimited(_validated_body(spark, data_dir, ["TRAN", "FXRT"], validation))
    fixed = split_fixed_width(_validated_body(spark, data_dir, ["POSN"], validation))
    cols = ["file_name", "line_no", "_good", "reason"]
    return quarantine_report(delimited.select(*cols).unionByName(fixed.select(*cols)))


def missing_file_numbers(lines: DataFrame, controls: DataFrame) -> DataFrame:
    """Runs of feed file numbers that must be sent again: series, first_no, last_no, n_missing, n_rejected.

    A file's number is the last six characters of its header line, its series the first three
    characters of its name's fourth part; other headers and names are left out. A number is held
    if one of its files passed validation. All others between a series' lowest and highest
    number are missing, and n_rejected counts the files received with such a number.
    """
    headers = lines.groupBy("file_name").agg(F.min_by(strip_one_cr("line"), "line_no").alias("header"))
    numbered = headers.where(F.col("header").rlike(r"(?s)^HDR.*[0-9]{6}\z")).select(
        "file_name", F.substring(name_part("file_name", 4), 1, 3).alias("series"), F.right("header", F.lit(6)).cast("long").alias("no")).where("series IS NOT NULL")
    passed = validate_files(lines, controls).where(F.col("status") == OK).select("file_name", F.lit(True).alias("ok"))
    numbers = numbered.join(passed, "file_name", "left").groupBy("series", "no").agg(
        F.count("*").alias("n_files"), F.coalesce(F.max("ok"), F.lit(False)).alias("held"))
    # Just outside a series, two numbers count as held, so every gap lies between two of them.
    ends = numbers.groupBy("series").agg(F.min("no").alias("lo"), F.max("no").alias("hi")).select(
        "series", F.explode(F.array(F.col("lo") - 1, F.col("hi") + 1)).alias("no"), F.lit(0).cast("long").alias("n_files"), F.lit(True).alias("held"))
    earlier = Window.partitionBy("series").orderBy("no").rowsBetween(Window.unboundedPreceding, -1)
    return (numbers.union(ends).withColumn("first_no", F.last(F.when(F.col("held"), F.col("no")), ignorenulls=True).over(earlier) + 1)
            .groupBy("series", "first_no").agg((F.max(F.when(F.col("held"), F.col("no"))) - 1).alias("last_no"),
                                               F.sum(F.when(F.col("held"), 0).otherwise(F.col("n_files"))).alias("n_rejected"))
            .where("last_no >= first_no")
            .select("series", "first_no", "last_no", (F.col("last_no") - F.col("first_no") + 1).alias("n_missing"), "n_rejected"))


def feed_resend_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """File numbers to be sent again, over all received feed files."""
    return missing_file_numbers(read_table(spark, data_dir, "feed_lines"), read_table(spark, data_dir, "feed_controls"))
