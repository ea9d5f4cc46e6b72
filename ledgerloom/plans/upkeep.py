"""Landing-area upkeep: retention of batch directories and the Avro schema inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.tables import read_table
from ledgerloom.session import new_work_dir

DAY_MICROS = 86400 * 1_000_000


def expired_directories(listing: DataFrame, as_of: dt.datetime, keep_days: int,
                        root: str = "/landing", depth: int = 2) -> DataFrame:
    """Direct child directories of the cleaned folders older than ``keep_days`` whole days.

    The cleaned folders sit ``depth`` levels under ``root``
    (``/landing/<region>/<feed>``). A child's age is the whole days between
    its modification time and ``as_of``; it expires when the age exceeds
    ``keep_days``. Files inside an expired directory go with it and are not listed.
    """
    child = "^" + root.rstrip("/") + "(/[^/]+){" + str(depth + 1) + "}$"
    as_of_us = int(as_of.replace(tzinfo=as_of.tzinfo or dt.timezone.utc).timestamp()) * 1_000_000
    age = F.floor((F.lit(as_of_us) - F.unix_micros("modification_time")) / DAY_MICROS).cast("long")
    return (listing.where(F.col("is_dir") & F.col("path").rlike(child))
            .select("path", "modification_time", age.alias("age_days"))
            .where(F.col("age_days") > keep_days))


def write_deletion_manifest(expired: DataFrame, path: str) -> str:
    """The separate, explicit step after listing: record the directories to remove.

    The manifest is handed to the storage team's delete tool; this library
    never removes data it did not write itself.
    """
    expired.select("path").write.parquet(path)
    return path


def landing_retention_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing batch directories older than 30 whole days as of 2026-04-15 UTC."""
    as_of = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)
    return expired_directories(read_table(spark, data_dir, "landing_files"), as_of, keep_days=30)


def schema_inventory(listing: DataFrame) -> DataFrame:
    """Avro files grouped by exact writer-schema text; an unreadable header (null) is its own group."""
    avro = listing.where(~F.col("is_dir") & F.col("path").endswith(".avro"))
    return avro.groupBy(F.col("avro_schema").alias("schema_json")).agg(
        F.count(F.lit(1)).alias("n_files"), F.array_sort(F.collect_list("path")).alias("paths"))


def avro_schema_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Avro files of the landing listing grouped by writer schema."""
    return schema_inventory(read_table(spark, data_dir, "landing_files"))


def retention_with_manifest(spark: SparkSession, data_dir: str) -> str:
    """List expired directories, then write the deletion manifest as a separate step."""
    expired = landing_retention_cleanup(spark, data_dir)
    return write_deletion_manifest(expired, new_work_dir(spark, "retention_manifest"))
