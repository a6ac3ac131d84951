"""Column comparisons between source 1 and source 2."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tieout.functions.columns import column, holds

logger = logging.getLogger(__name__)

# Maps each accepted mode alias to its canonical name.
MODES = {
    "exact": "exact",
    "abs": "abs",
    "absolute": "abs",
    "opposite": "opposite",
    "reverse": "opposite",
    "inv": "opposite",
}

_MAX_PRECISION = 38
_NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


class UnusableComparison(ValueError):
    """Raised when a comparison is malformed, references an unknown column or compares incompatible types."""


@dataclass(frozen=True)
class Comparison:
    """A rule that flags joined pairs whose ``left`` and ``right`` values differ.

    For numbers a and b, the difference is ``|a - b|`` in mode ``exact``, ``||a| - |b||`` in mode ``abs`` and
    ``|a + b|`` in mode ``opposite``. A pair is flagged when the difference is strictly greater than ``tolerance``,
    using exact arithmetic for decimals and floating point for doubles. Strings compared with numbers are cast, and
    unparseable strings become null. Other types are flagged when unequal. Nulls are flagged only when ``null_safe``
    is set and the other side is non-null.
    """

    left: str
    right: str | None = None
    mode: str = "exact"
    tolerance: Decimal | float | str | None = None
    name: str | None = None
    null_safe: bool = False

    def __post_init__(self):
        if self.mode not in MODES:
            raise UnusableComparison(
                f"Unknown mode {self.mode!r}; choose one of {', '.join(MODES)}"
            )
        if self.tolerance is not None and not _NUMBER.fullmatch(str(self.tolerance)):
            raise UnusableComparison(f"The tolerance {self.tolerance!r} isn't a number")

    @classmethod
    def of(cls, comparison: Comparison | str, *, lenient: bool = False) -> Comparison:
        """Parse ``left[:right[:mode][:tolerance]]``, e.g. ``amount:net:abs:0.01``, or return a ``Comparison`` as is.

        An unknown mode raises ``UnusableComparison``. With ``lenient``, it logs a warning and falls back to ``exact``.
        """
        if isinstance(comparison, Comparison):
            return comparison
        left, right, mode, tolerance = (comparison.split(":", 3) + [None] * 3)[:4]
        if mode is not None and tolerance is None and _NUMBER.fullmatch(mode):
            mode, tolerance = None, mode
        if lenient and mode is not None and mode not in MODES:
            logger.warning(
                "Unknown mode %r in comparison %r; comparing exactly", mode, comparison
            )
            mode = None
        return cls(left, right, "exact" if mode is None else mode, tolerance)

    def __str__(self) -> str:
        """Format the comparison as ``left:right[:mode][:tolerance]``."""
        mode = None if self.mode == "exact" else self.mode
        parts = (self.left, self.right or self.left, mode, self.tolerance)
        return ":".join(str(part) for part in parts if part is not None)


@dataclass(frozen=True, eq=False)
class BoundComparison:
    """A comparison resolved to two column expressions that should be equal or within ``tolerance``.

    The sign convention is already applied, so each expression references only columns from its own side.
    """

    name: str
    left: Column
    right: Column
    tolerance: Decimal | float | None = None
    null_safe: bool = False

    def differs(self, left: Column, right: Column) -> Column:
        """Return a non-null boolean column indicating whether the two values differ."""
        mismatch = (
            left != right
            if self.tolerance is None
            else F.abs(left - right) > self.tolerance
        )
        return (
            holds(mismatch) | (left.isNull() != right.isNull())
            if self.null_safe
            else holds(mismatch)
        )

    @property
    def flag(self) -> Column:
        """A boolean column indicating whether a joined pair fails this comparison."""
        return self.differs(self.left, self.right)


@dataclass(frozen=True)
class JoinSide:
    """One side of a reconciliation join: its schema and how its columns are named after the join."""

    schema: StructType
    prefix: str
    keys: Sequence[str]

    def joined_name(self, name: str) -> str:
        """Return the column's name after the join. Join keys are unchanged; other columns are prefixed."""
        return name if name in self.keys else self.prefix + name

    def find(self, name: str) -> StructField:
        """Look up a schema field by its source or joined column name."""
        by_name = {self.joined_name(field.name): field for field in self.schema}
        by_name |= {self.prefix + key: self.schema[key] for key in self.keys}
        by_name |= {field.name: field for field in self.schema}
        if name not in by_name:
            raise UnusableComparison(f"No column {name!r} among {self.schema.names}")
        return by_name[name]


def bind_comparisons(
    comparisons: Iterable[Comparison | str],
    left: JoinSide,
    right: JoinSide,
    on_unusable: str = "raise",
) -> list[BoundComparison]:
    """Resolve comparisons against both schemas. ``on_unusable="skip"`` skips invalid ones with a warning."""
    if on_unusable not in ("raise", "skip"):
        raise ValueError(f"on_unusable must be 'raise' or 'skip', not {on_unusable!r}")
    bound = []
    for comparison in comparisons:
        try:
            bound.append(
                _bind_comparison(
                    Comparison.of(comparison, lenient=on_unusable == "skip"),
                    left,
                    right,
                )
            )
        except UnusableComparison as error:
            if on_unusable == "raise":
                raise
            logger.warning("Skipping comparison %r: %s", str(comparison), error)
    return bound


def _bind_comparison(
    comparison: Comparison, left: JoinSide, right: JoinSide
) -> BoundComparison:
    left_field = left.find(comparison.left)
    right_field = right.find(
        comparison.left if comparison.right is None else comparison.right
    )
    left_col = column(left.joined_name(left_field.name))
    right_col = column(right.joined_name(right_field.name))
    name = comparison.name or comparison.left
    types = (left_field.dataType, right_field.dataType)

    if (
        not any(isinstance(data_type, NumericType) for data_type in types)
        and types[0] == types[1]
    ):
        return BoundComparison(name, left_col, right_col, None, comparison.null_safe)
    if not all(isinstance(data_type, (NumericType, StringType)) for data_type in types):
        raise UnusableComparison(
            f"Can't compare {types[0].simpleString()} with {types[1].simpleString()}"
        )

    common_type = _common_number_type(types)
    left_col = left_col.try_cast(common_type)
    right_col = right_col.try_cast(common_type)
    if MODES[comparison.mode] == "abs":
        left_col = F.abs(left_col)
        right_col = F.abs(right_col)
    elif MODES[comparison.mode] == "opposite":
        right_col = -right_col
    tolerance_type = Decimal if isinstance(common_type, DecimalType) else float
    tolerance = (
        None
        if comparison.tolerance is None
        else tolerance_type(str(comparison.tolerance))
    )
    return BoundComparison(name, left_col, right_col, tolerance, comparison.null_safe)


def _common_number_type(types: Sequence[DataType]) -> DataType:
    """Return double if either type is floating point, otherwise a decimal wide enough for both (up to 38 digits)."""
    if any(isinstance(data_type, (DoubleType, FloatType)) for data_type in types):
        return DoubleType()
    decimals = [_as_decimal(data_type) for data_type in types]
    integer_digits = max(decimal.precision - decimal.scale for decimal in decimals)
    scale = min(
        max(decimal.scale for decimal in decimals), _MAX_PRECISION - integer_digits
    )
    return DecimalType(integer_digits + scale, scale)


def _as_decimal(data_type: DataType) -> DecimalType:
    if isinstance(data_type, DecimalType):
        return data_type
    return (
        DecimalType(37, 12) if isinstance(data_type, StringType) else DecimalType(19, 0)
    )
