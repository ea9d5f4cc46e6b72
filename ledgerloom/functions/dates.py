"""Business-date parsing and epoch conversion as Spark column expressions.

Feeds carry business dates as ``dd-MMM-yy`` text (``05-Jan-26``). The rules:
a two-digit day, an English month abbreviation in any letter case, a two-digit
year meaning 20yy; a day past the month's end is clamped to the month's last
day. Anything else reads as null. Everything stays inside Spark's code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January to December, upper case.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

_DD_MMM_YY = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dd_mmm_yy(text) -> Column:
    """``dd-MMM-yy`` text to a DATE, or null when the text does not read.

    ``31-Feb-26`` is clamped to 2026-02-28; ``5-Jan-26``, ``20260105`` and
    ``32-Jan-26`` are null. The expression is kept small (one pattern test,
    no repeated branches) so that it compiles to compact generated code.
    """
    t = _col(text)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month = F.array_position(months, F.upper(F.substring(t, 4, 3))).cast("int")
    year = F.substring(t, 8, 2).try_cast("int") + F.lit(2000)
    # First of the month; null for an unknown month (position 0).
    first = F.try_make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    day = F.substring(t, 1, 2).try_cast("int")
    clamped = F.least(day, F.dayofmonth(F.last_day(first)))
    return F.when(t.rlike(_DD_MMM_YY) & day.between(1, 31), F.date_add(first, clamped - 1))


def parse_yyyymmdd(text) -> Column:
    """``yyyyMMdd`` text to a DATE; null unless it is a real calendar date."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{8}\z"), F.try_to_date(t, "yyyyMMdd"))


def utc_midnight_epoch(date) -> Column:
    """Epoch seconds of the UTC midnight that starts ``date``."""
    return F.unix_date(_col(date)).cast("long") * F.lit(86400)


def day_start_epoch(date, zone) -> Column:
    """Epoch seconds of the first instant of ``date`` in time zone ``zone``.

    ``zone`` is a zone id, literal or column. When local midnight does not
    exist (a daylight-saving gap) this is the first instant after the gap; when
    it happens twice, the earlier one.
    """
    d = _col(date)
    z = F.lit(zone) if isinstance(zone, str) else zone
    ts = F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d),
                          F.lit(0), F.lit(0), F.lit(0), z)
    return F.unix_seconds(ts)


def date_text_to_epoch(text, zone) -> Column:
    """``dd-MMM-yy`` text to the epoch second at which that day starts in ``zone``."""
    return day_start_epoch(parse_dd_mmm_yy(text), zone)
