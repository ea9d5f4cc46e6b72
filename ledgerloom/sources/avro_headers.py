"""Writer schemas of Avro container files, read from their headers only.

An Avro container file starts with ``Obj\\x01`` and a metadata map whose
``avro.schema`` entry is the writer schema as JSON. Tasks read just enough
bytes of each file to decode that map; unreadable headers give a null schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.ranges import list_files, open_file

MAGIC = b"Obj\x01"


class _Short(Exception):
    pass


def _long(buf: bytes, pos: int) -> tuple[int, int]:
    """A zig-zag varint long at ``pos``; returns (value, next position)."""
    shift, acc = 0, 0
    while True:
        if pos >= len(buf):
            raise _Short()
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7


def _bytes(buf: bytes, pos: int) -> tuple[bytes, int]:
    n, pos = _long(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise _Short()
    return buf[pos:pos + n], pos + n


def header_schema(buf: bytes) -> str | None:
    """The ``avro.schema`` text of a header; raises ``_Short`` when more bytes are needed."""
    if len(buf) < 4:
        raise _Short()
    if buf[:4] != MAGIC:
        return None
    pos = 4
    while True:
        count, pos = _long(buf, pos)
        if count == 0:
            return None
        if count < 0:
            count = -count
            _size, pos = _long(buf, pos)
        for _ in range(count):
            key, pos = _bytes(buf, pos)
            value, pos = _bytes(buf, pos)
            if key == b"avro.schema":
                return value.decode("utf-8")


def read_avro_schemas(spark: SparkSession, path: str, glob: str = "*.avro") -> DataFrame:
    """One row per Avro file under ``path``: ``path``, ``schema_json`` (null when unreadable)."""

    def read(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for p, length in zip(pdf["path"], pdf["length"]):
                schema, want = None, 4096
                try:
                    with open_file(p) as f:
                        while True:
                            buf = f.read_at(min(want, int(length)), 0)
                            try:
                                schema = header_schema(buf)
                                break
                            except _Short:
                                if want >= int(length):
                                    break
                                want *= 4
                except (OSError, UnicodeDecodeError):
                    schema = None
                out.append(schema)
            yield pd.DataFrame({"path": pdf["path"], "schema_json": out})

    files = list_files(spark, path, glob)
    return files.select("path", "length").repartition("path").mapInPandas(read, "path string, schema_json string")


def group_by_schema(schemas: DataFrame) -> DataFrame:
    """Files grouped by exact writer-schema text: schema_json, n_files, sorted paths."""
    return schemas.groupBy("schema_json").agg(
        F.count(F.lit(1)).alias("n_files"), F.array_sort(F.collect_list("path")).alias("paths"))
