"""History of a keyed table: every version of a row with the period in which it held."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "rowkey"


def row_versions(table: DataFrame, changes: DataFrame, value_cols: Sequence[str], at: str, order_cols: Sequence[str],
                 op_col: str = "op", delete: str = "D", key: str = KEY) -> DataFrame:
    """The key, ``value_cols``, valid_from and valid_to of every version that a change log makes of a table's rows.

    ``table`` holds the rows before all changes; their valid_from is null. Changes apply per key
    in order of ``at``, ties by ``order_cols``, under the rules of
    :func:`ledgerloom.operators.keyed.apply_change_log`: a null keeps the value, a delete ends
    the row, and a later upsert starts a new one. A version holds from valid_from, included, to
    valid_to, excluded and null for the last. Versions that another change replaced at the same
    moment are left out.
    """
    kind = changes.schema[at].dataType
    before = table.select(key, F.lit(None).cast(kind).alias("valid_from"), F.lit(False).alias("gone"),
                          F.struct(*[F.lit(None).cast(changes.schema[c].dataType) for c in order_cols]).alias("turn"), *value_cols)
    after = changes.select(key, F.col(at).alias("valid_from"), (F.col(op_col) == delete).alias("gone"), F.struct(*order_cols).alias("turn"), *value_cols)
    in_order = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first(), "turn")
    # A delete begins a new life, into which no earlier value reaches.
    lives = before.union(after).withColumns({
        "life": F.sum(F.col("gone").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)), "valid_to": F.lead("valid_from").over(in_order)})
    so_far = Window.partitionBy(key, "life").orderBy(F.col("valid_from").asc_nulls_first(), "turn").rowsBetween(Window.unboundedPreceding, 0)
    return (lives.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in value_cols})
            .where("NOT gone AND (valid_from IS NULL OR valid_to IS NULL OR valid_from < valid_to)")
            .select(key, "valid_from", "valid_to", *value_cols))


def as_of(rows: DataFrame, history: DataFrame, row_key: str, moment: str, key: str = KEY) -> DataFrame:
    """``rows`` beside the version of the row under ``row_key`` that held at ``moment``; rows without one are dropped.

    A key has few versions against the rows that may ask for it, so Spark can split a busy key's
    rows over tasks and give each the versions.
    """
    held = ((F.col("valid_from").isNull() | (F.col("valid_from") <= F.col(moment)))
            & (F.col("valid_to").isNull() | (F.col(moment) < F.col("valid_to"))))
    return rows.join(history, (F.col(row_key) == F.col(key)) & held)
