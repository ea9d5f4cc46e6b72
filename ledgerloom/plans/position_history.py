"""Positions as they stood when transactions were posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_midnight_epoch
from ledgerloom.functions.keys import joined_key
from ledgerloom.operators import history
from ledgerloom.operators.keyed import write_keyed
from ledgerloom.operators.versions import CHANGE_ORDER
from ledgerloom.plans.postings import valid_transactions

POSITION_VALUES = ("status", "qty", "mkt_val_cents")


def positions_at_posting(spark: SparkSession, postings: DataFrame, positions: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """For each current transaction, the position of its account and business day at the moment it was posted.

    ``changes`` are position changes with the time ``effective_ts`` from which they count. The
    whole history goes to ``<out_dir>/position_history``, one row per version with its period.
    Transactions whose position did not exist at that moment have no row.
    """
    versions = history.row_versions(positions, changes.dropDuplicates(["change_id"]), POSITION_VALUES, "effective_ts", CHANGE_ORDER)
    write_keyed(versions, f"{out_dir}/position_history")
    posted = valid_transactions(postings).select("txn_id", "event_ts", joined_key("acct_key", utc_midnight_epoch("bus_dt")).alias("position_key"))
    held = history.as_of(posted, spark.read.parquet(f"{out_dir}/position_history"), "position_key", "event_ts")
    return held.select("txn_id", "position_key", "valid_from", "valid_to", *POSITION_VALUES)
