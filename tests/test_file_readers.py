"""Readers that take files apart: mainframe records, Avro headers, numbered lines."""

import datetime
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from collected import rows
from ledgerloom.plans.schema_drift import schema_drift
from ledgerloom.session import hadoop_fs
from ledgerloom.sources.avro_headers import group_by_schema, read_avro_schemas
from ledgerloom.sources.files import avro_format, numbered_lines


def _write_bytes(spark, path, data: bytes):
    fs, p = hadoop_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(data))
    out.close()


def _posn(key: str, dt: str, qty_hex: str, val_hex: str, lot_hex: str, ccy: str) -> bytes:
    text = bytes(ord(c) for c in key.ljust(13)).decode("latin-1").encode("cp037")
    return (text + dt.encode("cp037") + bytes.fromhex(qty_hex) + bytes.fromhex(val_hex)
            + bytes.fromhex(lot_hex) + ccy.encode("cp037") + b"\x40" * 6)


def test_schema_drift_reads_long_headers_and_sets_unreadable_ones_apart(spark, scratch):
    """Fields that come, go and change type; a header above one MiB; a file that is no Avro file."""
    fmt, when = avro_format(spark), datetime.datetime(2026, 1, 5)
    files = {"x/one": ("id bigint, s string", ""), "x/two": ("id int", ""), "x/long": ("id bigint", "n" * (1 << 20))}
    listing = []
    for i, (name, (schema, long_name)) in enumerate(files.items()):
        folder = f"{scratch}/landing/emea/{name}"
        df = spark.createDataFrame([], schema)
        df.coalesce(1).write.format(fmt).option("recordName", "R" + long_name).save(folder)
        fs, p = hadoop_fs(spark, folder)
        listing += [(s.getPath().toString().split(scratch, 1)[1], when + datetime.timedelta(days=i))
                    for s in fs.listStatus(p) if s.getPath().getName().endswith(".avro")]
    _write_bytes(spark, f"{scratch}/landing/emea/x/bad.avro", b"not an avro file")
    known = spark.createDataFrame(listing, "path string, modification_time timestamp")
    got = rows(schema_drift(spark, scratch, known, f"{scratch}/out"))
    assert got == [("x", "id", 3, 0, 2, when, when + datetime.timedelta(days=2)), ("x", "s", 1, 2, 1, when, when)]
    assert rows(spark.read.parquet(f"{scratch}/out/unreadable")) == [("/landing/emea/x/bad.avro",)]


def test_avro_schema_inventory_from_headers(spark, scratch):
    fmt = avro_format(spark)
    spark.createDataFrame([(1, "a")], "id bigint, s string").coalesce(1).write.format(fmt).save(f"{scratch}/one")
    spark.createDataFrame([(2, "b")], "id bigint, s string").coalesce(1).write.format(fmt).save(f"{scratch}/two")
    spark.createDataFrame([(3,)], "id bigint").coalesce(1).write.format(fmt).save(f"{scratch}/three")
    _write_bytes(spark, f"{scratch}/bad.avro", b"not an avro file")
    grouped = {r["schema_json"]: r["n_files"] for r in group_by_schema(read_avro_schemas(spark, scratch)).collect()}
    assert sorted(grouped.values()) == [1, 1, 2]
    assert None in grouped
    assert any('"name":"s"' in k for k in grouped if k)


def test_line_numbers_across_splits(spark, scratch):
    lines = [f"line {i}" if i % 7 else "" for i in range(1, 3001)]
    _write_bytes(spark, f"{scratch}/t.txt", ("\n".join(lines)).encode())
    _write_bytes(spark, f"{scratch}/u.txt", b"a\r\nb\rc")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = numbered_lines(spark, scratch)
        t = {r["line_no"]: r["line"] for r in got.where(F.col("path").endswith("t.txt")).collect()}
        u = sorted((r["line_no"], r["line"]) for r in got.where(F.col("path").endswith("u.txt")).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert t == {i + 1: v for i, v in enumerate(lines)}
    assert u == [(1, "a"), (2, "b"), (3, "c")]
