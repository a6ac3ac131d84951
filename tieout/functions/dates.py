"""Date and timestamp expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    unix_micros,
)

MICROS_PER_DAY = 86_400_000_000


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")
    )


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return substring_index(
        timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string"),
        ".",
        1,
    )


def in_utc_month(timestamp_column: str, year_month: str) -> Column:
    """Check whether a timestamp falls in a ``yyyy-MM`` UTC month, using a range to allow predicate pushdown."""
    year, month = map(int, year_month.split("-"))
    start = datetime(year, month, 1, tzinfo=timezone.utc)
    end = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=timezone.utc)
    return (col(timestamp_column) >= start) & (col(timestamp_column) < end)
