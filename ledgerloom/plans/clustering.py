"""The transaction table stored for filters on business date and on branch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.postings import load_transactions
from ledgerloom.plans.tables import read_table
from ledgerloom.session import new_work_dir
from ledgerloom.sinks.clustered import write_clustered

BRANCH = "substring(acct_key, 1, 3)"


def files_per_filter(stored: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """For every value of each filter: its rows, and the files whose smallest to largest value spans it."""
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("filter_column"), c.cast("string").alias("filter_value"))
                                for name, c in filters.items()]))
    per_file = (stored.select(F.col("_metadata.file_path").alias("file"), pairs.alias("f")).select("file", "f.*")
                .groupBy("filter_column", "filter_value", "file").agg(F.count(F.lit(1)).alias("n")))
    spans = per_file.groupBy("filter_column", "file").agg(F.min("filter_value").alias("low"), F.max("filter_value").alias("high"))
    values = per_file.where(F.col("filter_value").isNotNull()).groupBy("filter_column", "filter_value").agg(F.sum("n").alias("n_rows"))
    return (values.join(spans, "filter_column").where("filter_value BETWEEN low AND high")
            .groupBy("filter_column", "filter_value", "n_rows").agg(F.count(F.lit(1)).alias("n_files"))
            .select("filter_column", "filter_value", "n_rows", "n_files"))


def transaction_file_clustering(spark: SparkSession, data_dir: str, files: int = 64) -> DataFrame:
    """Store the loaded transactions clustered by business date and branch; report the files each filter needs."""
    out = new_work_dir(spark, "clustered_transactions")
    table = load_transactions(spark, read_table(spark, data_dir, "posting_events"), f"{out}/load").table
    write_clustered(table, f"{out}/clustered", [F.col("bus_dt"), F.expr(BRANCH)], files)
    return files_per_filter(spark.read.schema(table.schema).parquet(f"{out}/clustered"), {"bus_dt": F.col("bus_dt"), "branch": F.expr(BRANCH)})
