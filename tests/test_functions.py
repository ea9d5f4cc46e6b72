"""Dates, keys, printed rows and mainframe field decoding, against literal values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerloom.functions.dates import date_text_to_epoch, parse_dd_mmm_yy, parse_yyyymmdd
from ledgerloom.functions.keys import padded_key
from ledgerloom.functions.text import printed_row


@pytest.mark.parametrize("text,zone,epoch", [
    ("11-Sep-24", "UTC", 1726012800),
    ("11-Sep-24", "America/New_York", 1726027200),
    ("11-SEP-24", "UTC", 1726012800),
    ("01-Jan-99", "UTC", 4070908800),
    ("31-Feb-24", "UTC", 1709164800),
    ("04-Nov-18", "America/Sao_Paulo", 1541300400),
    ("03-Nov-24", "America/Havana", 1730606400),
    ("1-Sep-24", "UTC", None),
    ("32-Jan-24", "UTC", None),
    ("00-Jan-24", "UTC", None),
    ("11-Sept-24", "UTC", None),
    ("20240911", "UTC", None),
    (None, "UTC", None),
])
def test_date_to_epoch(spark, text, zone, epoch):
    df = spark.createDataFrame([(text, zone)], "t string, z string")
    assert df.select(date_text_to_epoch("t", F.col("z"))).first()[0] == epoch


def test_clamp_and_case(spark):
    df = spark.createDataFrame([("31-feb-26",), ("30-Apr-26",), ("31-APR-26",)], "t string")
    got = [r[0] for r in df.select(parse_dd_mmm_yy("t")).collect()]
    assert got == [dt.date(2026, 2, 28), dt.date(2026, 4, 30), dt.date(2026, 4, 30)]


def test_yyyymmdd(spark):
    df = spark.createDataFrame([("20260105",), ("20260230",), ("2026015",), ("2026O105",)], "t string")
    assert [r[0] for r in df.select(parse_yyyymmdd("t")).collect()] == [dt.date(2026, 1, 5), None, None, None]


def test_padded_key_rejects_null_and_wide_parts(spark):
    df = spark.createDataFrame([("123", 45), ("12345678901234", 1), (None, 1), ("1", None)], "a string, n bigint")
    got = [r[0] for r in df.select(padded_key([("a", 13), ("n", 19)])).collect()]
    assert got == ["0000000000123#0000000000000000045", None, None, None]


def test_printed_row_size(spark):
    # The two starting rows of the partition fixture print as 17 bytes: "[a,1,x]" and "[b,null,y]".
    df = spark.createDataFrame([("a", 1, "x"), ("b", None, "y")], "k string, v bigint, p string")
    assert df.select(F.sum(F.octet_length(printed_row(df)))).first()[0] == 17


def test_printed_timestamp_drops_trailing_zeros(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 5, 1, 2, 3, 120000),), (dt.datetime(2026, 1, 5),)], "t timestamp")
    assert [r[0] for r in df.select(printed_row(df)).collect()] == [
        "[2026-01-05 01:02:03.12]", "[2026-01-05 00:00:00]"]


def _one(spark, hexstr, col):
    df = spark.createDataFrame([(bytes.fromhex(hexstr),)], "b binary")
    return df.select(col).first()[0]


def test_printed_timestamp_is_utc_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP'2026-01-05 05:00:00 UTC' AS t")
        assert df.select(printed_row(df)).first()[0] == "[2026-01-05 05:00:00]"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_patterns_reject_a_trailing_line_break(spark):
    from pyspark.sql import functions as F

    from ledgerloom.functions.dates import parse_dd_mmm_yy, parse_yyyymmdd
    from ledgerloom.functions.text import strip_one_cr
    row = spark.range(1).select(parse_dd_mmm_yy(F.lit("05-Jan-26\n")), parse_yyyymmdd(F.lit("20260105\n")),
                                strip_one_cr(F.lit("a\r\r")), strip_one_cr(F.lit("a\r\n"))).first()
    assert tuple(row) == (None, None, "a\r", "a\r\n")
