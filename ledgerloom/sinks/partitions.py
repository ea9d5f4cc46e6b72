"""Partitioned tables: replacing touched partitions and registering them in the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def partition_paths(batch: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct ``a=x/b=y/`` paths a batch writes; a null value is spelled as Hive spells it."""
    parts = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(HIVE_NULL)), F.lit("/"))
             for c in cols]
    return batch.select(*cols).distinct().select(F.concat(*parts).alias("part_path"))


def touched_partitions(batch: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct ``a=x/b=y/`` partition paths a batch will write."""
    return partition_paths(batch, list(cols))


def replace_partitions(spark: SparkSession, batch: DataFrame, path: str, cols: Sequence[str],
                       table: str | None = None) -> None:
    """Replace exactly the partitions present in ``batch`` and keep all others.

    Spark's dynamic partition overwrite stages the new files and swaps in only
    the touched partitions, so a failed write leaves the table as it was; an
    empty batch replaces nothing; a null value is a partition like any other.
    With ``table``, the partitions are then registered in the catalog.
    """
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))
    if table is not None:
        recover_partitions(spark, table)


def replace_table_partitions(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Replace exactly the partitions of catalog table ``table`` that ``batch`` holds rows for.

    The catalog knows the table's location and partition columns, and lists new partitions at once.
    """
    (batch.select(*spark.table(table).columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").insertInto(table))


def recover_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Register partition folders written outside the catalog; returns the listed partitions."""
    spark.catalog.recoverPartitions(table)
    return spark.sql(f"SHOW PARTITIONS {table}")
