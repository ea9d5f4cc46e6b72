"""Feed validation as lines and control records stream in, in any order.

Each micro-batch is summed up per file: lines seen, the non-empty count, the last non-empty
line, and the latest control. These parts merge with those of earlier batches, and every
batch re-derives each file's status from them, so a control arriving after its lines (or
lines after their control) revises the status. The parts are kept as a table, one row per
file, so a micro-batch costs no more than its rows and the list of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import strip_one_cr
from ledgerloom.plans.feeds import VALIDATION_COLUMNS, validation_from_parts

_CONTROL = "struct<received_ts: timestamp, header_count: int, trailer_count: int, declared_count: bigint, count_adjust: int>"
#: Outputs of :func:`feed_validation_step`.
FEED_OUTPUTS = ["files", "validation"]


def file_arrivals(lines: DataFrame, controls: DataFrame) -> DataFrame:
    """A line stream and a control stream as one; each row carries what it adds to its file's parts.

    Lines are taken once each: a (file_name, line_no) pair never repeats.
    """
    line = strip_one_cr("line")
    nonempty = F.coalesce(line != "", F.lit(False))
    ln = lines.select("file_name", F.lit(1).cast("long").alias("_lines"), nonempty.cast("long").alias("_n"),
                      F.when(nonempty, F.col("line_no").cast("long")).alias("_last_no"), F.when(nonempty, line).alias("_last"),
                      F.lit(None).cast(_CONTROL).alias("_ctl"))
    ct = controls.select("file_name", F.lit(0).cast("long").alias("_lines"), F.lit(0).cast("long").alias("_n"),
                         F.lit(None).cast("long").alias("_last_no"), F.lit(None).cast("string").alias("_last"),
                         F.struct("received_ts", "header_count", "trailer_count",
                                  F.col("declared_count").cast("long").alias("declared_count"),
                                  "count_adjust").cast(_CONTROL).alias("_ctl"))
    return ln.unionByName(ct)


def file_state(parts: DataFrame) -> DataFrame:
    """One row per file from any number of its parts, whatever their order."""
    return parts.groupBy("file_name").agg(
        F.sum("_lines").alias("_lines"), F.sum("_n").alias("_n"),
        F.max("_last_no").alias("_last_no"), F.max_by("_last", "_last_no").alias("_last"),
        F.max_by("_ctl", "_ctl.received_ts").alias("_ctl"))


def validation_from_state(state: DataFrame) -> DataFrame:
    parts = state.select(
        "file_name", F.when(F.col("_lines") > 0, F.lit(True)).alias("_received"), "_n", "_last",
        F.when(F.col("_ctl").isNotNull(), F.lit(True)).alias("has_control"),
        F.col("_ctl.header_count").alias("header_count"), F.col("_ctl.trailer_count").alias("trailer_count"),
        F.col("_ctl.declared_count").alias("declared_count"), F.col("_ctl.count_adjust").alias("count_adjust"))
    return validation_from_parts(parts).select(*VALIDATION_COLUMNS)


def feed_validation_step(prev, batch, batch_id, write) -> None:
    """``VersionedBatchWriter`` step for micro-batches of :func:`file_arrivals`."""
    files = write("files", file_state(prev["files"].unionByName(batch) if prev else batch))
    write("validation", validation_from_state(files))
