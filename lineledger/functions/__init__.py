"""Column expressions shared by the jobs; all are built-in Spark functions."""

from lineledger.functions.columns import (
    compact_date,
    compact_day_range,
    device_flag,
    integer_text,
    line_key,
    month_of,
    nulls_last_key,
    strict_long,
    try_compact_date,
    upper_key,
)

__all__ = [
    "compact_date",
    "compact_day_range",
    "device_flag",
    "integer_text",
    "line_key",
    "month_of",
    "nulls_last_key",
    "strict_long",
    "try_compact_date",
    "upper_key",
]
