"""Strict parsing of cell values as dates and numbers.

Spark's casts are lenient: they trim whitespace and accept ``2025-1-5`` or ``1e3``. In financial files these values
are more likely to be errors, so strings must match a strict format before casting. Invalid values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, expr, floor, timestamp_add, when
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

# Accepted formats for integers, decimals and dates.
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Excel serial dates (days since 1899-12-30) for 1970-01-01, 0001-01-01 and 9999-12-31.
UNIX_EPOCH_SERIAL = 25_569
MIN_DATE_SERIAL = -693_593
MAX_DATE_SERIAL = 2_958_465

MILLIS_PER_DAY = 86_400_000


def text_to_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null if it is invalid."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def convert_cell(text: Column, is_number: Column, data_type: DataType) -> Column:
    """Cast a cell value to ``data_type``. ``is_number`` distinguishes numeric Excel cells from text cells."""
    if isinstance(data_type, DateType):
        date = date_from_unix_date(floor(_days_since_epoch(text)).cast("int"))
        return when(is_number, date).otherwise(text_to_date(text))
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        millis = F.round(_days_since_epoch(text) * MILLIS_PER_DAY).cast("long")
        timestamp_ntz = timestamp_add(
            "MILLISECOND", millis, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        )
        return when(is_number, timestamp_ntz.cast(data_type)).otherwise(
            text.try_cast(data_type)
        )
    if isinstance(data_type, NumericType):
        return when(is_number | text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def _days_since_epoch(serial_text: Column) -> Column:
    serial = serial_text.try_cast("double")
    return when(
        (serial >= MIN_DATE_SERIAL) & (serial < MAX_DATE_SERIAL + 1),
        serial - UNIX_EPOCH_SERIAL,
    )
