"""Text helpers used by feed and sizing jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def strip_one_cr(c) -> Column:
    """Remove a single trailing carriage return."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, "\r\\z", "")


def _field_text(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType | T.TimestampNTZType):
        # yyyy-MM-dd HH:mm:ss in UTC, then '.' and the fraction without trailing zeros.
        if isinstance(field.dataType, T.TimestampType):
            c = F.to_utc_timestamp(c, F.current_timezone())
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
        txt = F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))
    else:
        txt = c.cast("string")
    return F.coalesce(txt, F.lit("null"))


def printed_row(df: DataFrame) -> Column:
    """A row printed as ``[f1,f2,...]`` with nulls spelled ``null``.

    Integers print in decimal, strings as stored, timestamps in UTC as
    ``yyyy-MM-dd HH:mm:ss[.fraction]`` whatever the session time zone.
    """
    fields = [_field_text(f) for f in df.schema.fields]
    return F.concat(F.lit("["), F.concat_ws(",", *fields), F.lit("]"))
