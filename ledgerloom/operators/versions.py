"""Picking one row per key: latest versions, last changes, top ranks.

All of these are ``row_number() = 1`` (or ``<= k``) over a window. Spark plans
that filter as a grouped limit on both sides of the shuffle, so only the best
row of each key per input partition is shuffled: a key with a million copies
costs no more than a key with one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order of versions of one posting: higher seq, then later ingest, then larger event id.
POSTING_VERSION_ORDER = ("seq", "ingest_ts", "event_id")
# Order of changes to one keyed row: higher seq, then larger change id.
CHANGE_ORDER = ("seq", "change_id")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the one with the largest ``order_cols`` tuple."""
    return first_per_key(df, keys, [F.col(c).desc() for c in order_cols])


def top_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1 in ``rank_col``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def current_postings(postings: DataFrame) -> DataFrame:
    """The current version of every transaction of a posting stream.

    Redelivered copies are identical rows, so picking one row per ``txn_id``
    also drops them.
    """
    return latest_per_key(postings, ["txn_id"], POSTING_VERSION_ORDER)


def distinct_messages(postings: DataFrame) -> DataFrame:
    """One row per ``event_id``: redelivered copies of a message are identical."""
    return postings.dropDuplicates(["event_id"])
