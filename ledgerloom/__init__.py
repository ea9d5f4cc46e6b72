"""ledgerloom: batch and streaming loaders for banking feeds, built on Spark DataFrames.

The package reads feed files (Parquet, Avro, CSV, text, XML, mainframe records),
validates control counts, maps columns to target schemas, keeps keyed tables
(scan, look up, merge, delete by key or key prefix) and writes well-sized files
and safely replaced partitions. Every operator is a function from DataFrames to
DataFrames, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
