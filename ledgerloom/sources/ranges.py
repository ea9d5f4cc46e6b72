"""Reading byte ranges of files from inside tasks.

Listings come from Spark's ``binaryFile`` source with the ``content`` column
left out, so no file body passes through Spark or the driver; each task opens
its own files through ``pyarrow.fs`` (local, HDFS, S3, GCS).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under ``path``: ``path``, ``length``, ``modificationTime`` (file bodies are not read)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "length", "modificationTime")


def open_file(uri: str):
    """A random-access handle on ``uri`` (called inside tasks)."""
    import pyarrow.fs as pafs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://"):]
    fs, inner = pafs.FileSystem.from_uri(uri)
    return fs.open_input_file(inner)
