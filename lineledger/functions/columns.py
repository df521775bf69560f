"""Column expressions.

Everything here stays inside Catalyst and whole-stage codegen: no Python UDF
is involved, so rows never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the customer base's snapshot day, stored as an integer yyyyMMdd.
COMPACT_DATE_FORMAT = "yyyyMMdd"

# An optionally signed decimal integer, as a 64-bit cast accepts it.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_date(c: Column | str) -> Column:
    """Parse a yyyyMMdd value strictly; a malformed value fails the job."""
    return F.to_date(_col(c).cast("string"), COMPACT_DATE_FORMAT)


def try_compact_date(c: Column | str) -> Column:
    """Parse a yyyyMMdd value, giving NULL where it is not a calendar date."""
    text = _col(c).cast("string")
    return F.when(
        text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, COMPACT_DATE_FORMAT)
    )


def compact_day_range(c: Column | str, lo: dt.date, hi: dt.date | None) -> Column:
    """Range filter on the raw integer day, which Parquet can push down.

    A parsed-date predicate is opaque to the scan; this integer twin lets row
    groups and files outside the window be skipped before any parsing.
    """
    col = _col(c)
    cond = col >= F.lit(int(lo.strftime("%Y%m%d")))
    if hi is not None:
        cond = cond & (col <= F.lit(int(hi.strftime("%Y%m%d"))))
    return cond


def month_of(c: Column | str) -> Column:
    """First day of the month, as a DATE (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(c), "month")


def line_key(*parts: Column | str) -> Column:
    """Concatenate the line key parts with no separator; NULL if any is NULL."""
    return F.concat(*[_col(p) for p in parts])


def upper_key(c: Column | str) -> Column:
    """Case-folded join key; no trimming, NULL stays NULL."""
    return F.upper(_col(c))


def device_flag(c: Column | str, tag: str) -> Column:
    """``tag`` when the model column is set, else NULL."""
    return F.when(_col(c).isNotNull(), F.lit(tag))


def strict_long(c: Column | str) -> Column:
    """Cast text to a 64-bit integer; under ANSI mode bad input fails the job."""
    return _col(c).cast("long")


def integer_text(c: Column | str) -> Column:
    """True when the text is an optionally signed integer that fits 64 bits."""
    col = _col(c)
    return col.rlike(INTEGER_PATTERN) & col.try_cast("long").isNotNull()


def nulls_last_key(columns: list[Column]) -> Column:
    """A struct whose natural order is ascending with NULLs last; column i is its field ``v<i>``."""
    fields = []
    for i, c in enumerate(columns):
        fields += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*fields)
