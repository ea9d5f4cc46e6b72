"""File sources: Parquet, Avro, CSV, lines and delimited records.

Each returns a DataFrame; file names come from Spark's ``_metadata`` column,
so no file is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The Avro data source by class name: it resolves wherever Spark's Avro module is on
# the classpath, also where the short name "avro" is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Escaped spellings of record delimiters and the control characters they mean.
DELIMITER_ESCAPES = {"\\n": "\n", "\\r": "\r", "\\r\\n": "\r\n"}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with its stored schema."""
    return spark.read.parquet(path)


def avro_format(spark: SparkSession) -> str:
    """The Avro data source name to read and write with."""
    return AVRO_FORMAT


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro container files in a folder, whatever their names (``.avro`` suffix or not)."""
    return spark.read.format(avro_format(spark)).option("ignoreExtension", "true").load(path)


def read_csv(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Delimited text with a header line, column types inferred."""
    return spark.read.csv(path, sep=delimiter, header=True, inferSchema=True)


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.select(F.col("_metadata.file_name").alias("source_file"), "*")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One record per line; LF, CR and CRLF each end a line. Columns: source_file, value, then any partition columns."""
    return _with_file_name(spark.read.text(path))


def record_delimiter(delimiter: str | None) -> str | None:
    """The delimiter to split on: ``\\n``, ``\\r`` and ``\\r\\n`` spelled out become control characters."""
    if not delimiter:
        return None
    return DELIMITER_ESCAPES.get(delimiter, delimiter)


def read_records(spark: SparkSession, path: str, delimiter: str | None = None) -> DataFrame:
    """Records split on ``delimiter`` instead of line ends; no delimiter means lines."""
    d = record_delimiter(delimiter)
    reader = spark.read if d is None else spark.read.option("lineSep", d)
    return _with_file_name(reader.text(path))


def numbered_lines(spark: SparkSession, path: str, delimiter: str | None = None) -> DataFrame:
    """Lines of text files with their 1-based line number: path, file_name, line_no, line.

    Spark has no line numbers, and a file may span many splits. Within a
    split, rows keep file order and ``monotonically_increasing_id`` counts
    them; the splits of a file are then offset by the line counts of the
    earlier splits, from a small table of one row per split. No file is ever
    gathered into one task.
    """
    d = record_delimiter(delimiter)
    reader = spark.read if d is None else spark.read.option("lineSep", d)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"), F.col("value").alias("line"))
    blocks = raw.groupBy("path", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    j = raw.join(blocks.select("path", "_block", "_first", "_offset"), ["path", "_block"])
    return j.select("path", "file_name",
                    (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long").alias("line_no"), "line")
