"""How the writer schemas of a feed's Avro files change over time."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.avro_headers import read_avro_schemas


def schema_fields(schema_json: F.Column) -> F.Column:
    """A record schema's fields as (name, type) pairs of text; null when it is no readable schema.

    Types are written with sorted keys and no spaces, so equal JSON values give equal text.
    """
    parsed = F.try_parse_json(schema_json)
    fields = F.try_variant_get(parsed, "$.fields", "array<variant>")
    pairs = F.transform(fields, lambda f: F.struct(
        F.try_variant_get(f, "$.name", "string").alias("name"),
        F.to_json(F.try_variant_get(f, "$.type", "variant")).alias("type")))
    return F.when(F.try_variant_get(parsed, "$.type", "string") == "record", pairs)


def schema_drift(spark: SparkSession, files: str, listing: DataFrame, out_dir: str) -> DataFrame:
    """Per feed and field: how many files have it or lack it, its types, when it was first and last seen.

    ``listing`` gives each file's path below ``files`` (``/landing/<region>/<feed>/...``) and its
    modification time. Files whose header or schema cannot be read count nowhere; they are
    listed in ``<out_dir>/unreadable``.
    """
    root = re.sub(r"^\w+:/*", "/", files).rstrip("/")
    below = F.split("path", rf"\Q{root}\E", 2)[1].alias("path")
    found = read_avro_schemas(spark, files).select(below, schema_fields("schema_json").alias("fields"))
    found.write.parquet(f"{out_dir}/schemas")
    found = spark.read.parquet(f"{out_dir}/schemas")
    found.where(F.col("fields").isNull()).select("path").write.parquet(f"{out_dir}/unreadable")
    readable = found.where(F.col("fields").isNotNull()).withColumn("feed", F.split("path", "/")[3])
    per_feed = readable.groupBy("feed").agg(F.count(F.lit(1)).alias("_files"))
    seen = readable.join(listing.select("path", "modification_time"), "path").select(
        "feed", "modification_time", F.explode("fields").alias("f"))
    fields = seen.groupBy("feed", F.col("f.name").alias("field_name")).agg(
        F.count(F.lit(1)).alias("n_with"), F.count_distinct("f.type").alias("n_types"),
        F.min("modification_time").alias("first_seen"), F.max("modification_time").alias("last_seen"))
    return fields.join(per_feed, "feed").select(
        "feed", "field_name", "n_with", (F.col("_files") - F.col("n_with")).alias("n_without"), "n_types",
        "first_seen", "last_seen")
