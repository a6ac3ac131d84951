"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    try_divide,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier to handle dots, spaces and backticks in file headers."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(names: Iterable[str]) -> Column:
    """Check that all the named columns are non-null. Unlike ``dropna``, this does not treat NaN as missing."""
    return all_of(column(name).isNotNull() for name in names)


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def asc_nulls_last(names: Iterable[str]) -> list[Column]:
    """Build the library's standard sort order: ascending, nulls last, strings by code point."""
    return [F.asc_nulls_last(quoted(name)) for name in names]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator.cast("double"), denominator), lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def labels_where(
    conditions: Iterable[tuple[object, Column]], label_type: str = "string"
) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    empty_array = array().cast(f"array<{label_type}>")
    # concat supports codegen, whereas filtering an array would fall back to interpreted evaluation.
    arrays = [
        when(condition, array(lit(label))).otherwise(empty_array)
        for label, condition in conditions
    ]
    return concat(empty_array, *arrays)


def unpivot(rows: Iterable[Mapping[str, object]]) -> Column:
    """Unpivot a wide row into one row per mapping. Each mapping pairs output names with columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))
