"""Deterministic sampling and fault injection.

Randomness comes from hashing each row's values with the seed, so results don't depend on input order or
partitioning and are stable across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tieout.frames import union_by_name
from tieout.functions.columns import column, quoted
from tieout.functions.money import CENT
from tieout.operators.ordering import OrderedGroups
from tieout.operators.sieve import build_bloom_filter, with_bloom_filter_flag
from tieout.sources.staging import materialize

# Number of low-order bits dropped when bucketing hashes. The cutoff search first narrows to one bucket.
_BUCKET_SHIFT = 52

_SAMPLING_RESOLUTION = 1_000_000


def exact_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample exactly ``floor(fraction * n)`` of n rows without replacement. Duplicates count as separate rows.

    Most rows are selected if their hash is at or below a cutoff, which requires shuffling only the hashes. Duplicates
    share a hash and would all be kept or dropped together, so they are numbered and sampled systematically: row k is
    selected when ``floor(fraction * k)`` increases.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    rate, hashed_df = Fraction(str(fraction)), _with_hash(df, seed)
    counts_df = materialize(hashed_df.groupBy("_hash").count())
    bloom_filter = build_bloom_filter(counts_df.where("count > 1"), col("_hash"))
    hashed_df, counts_df = (
        with_bloom_filter_flag(frame, col("_hash"), bloom_filter, "_repeats")
        for frame in (hashed_df, counts_df)
    )

    numbered_df = (
        OrderedGroups(hashed_df.where("_repeats"), [], ["_hash", *df.columns])
        .position("_place")
        .rows
    )
    is_sampled = (
        col("_place").cast("decimal(19,0)") * rate.numerator % rate.denominator
        < rate.numerator
    )
    unique_sample_df = hashed_df.where(
        ~col("_repeats") & (col("_hash") <= lit(_find_hash_cutoff(counts_df, rate)))
    )
    return union_by_name([unique_sample_df, numbered_df.where(is_sampled)]).select(
        *map(quoted, df.columns)
    )


def _find_hash_cutoff(counts_df: DataFrame, rate: Fraction) -> int | None:
    """Return the hash cutoff that selects enough unique rows to complete the sample, or None if none are needed."""
    bucket = when(~col("_repeats"), shiftright("_hash", _BUCKET_SHIFT))
    histogram = dict(counts_df.groupBy(bucket).sum("count").collect())
    remaining = math.floor(rate * sum(histogram.values())) - math.floor(
        rate * histogram.pop(None, 0)
    )
    for bucket_id, row_count in sorted(histogram.items()):
        if 0 < remaining <= row_count:
            ranked_df = (
                OrderedGroups(counts_df.where(bucket == bucket_id), [], ["_hash"])
                .position("_place")
                .rows
            )
            return ranked_df.where(col("_place") == remaining).first()["_hash"]
        remaining -= row_count
    return None


@dataclass(frozen=True)
class Perturbation:
    """A fault to inject into ``column`` for a fraction (``share``) of the rows.

    ``change`` takes the original value and a random integer and returns the new value.
    """

    name: str
    share: float
    column: str
    change: Callable[[Column, Column], Column]

    @classmethod
    def overwrite(
        cls, name: str, fraction: float, col_name: str, replacement: object = None
    ) -> Perturbation:
        """Replace the value with a constant, null by default."""
        return cls(name, fraction, col_name, lambda value, rand: lit(replacement))

    @classmethod
    def shift(
        cls,
        name: str,
        fraction: float,
        col_name: str,
        min_amount: Decimal,
        max_amount: Decimal,
    ) -> Perturbation:
        """Add a random amount between ``min_amount`` and ``max_amount``, in whole cents."""
        cents_range = int(min_amount / CENT), int(max_amount / CENT)
        return cls(
            name,
            fraction,
            col_name,
            lambda value, rand: value + _random_int_between(rand, *cents_range) * CENT,
        )

    @classmethod
    def delay(
        cls, name: str, fraction: float, col_name: str, min_days: int, max_days: int
    ) -> Perturbation:
        """Delay a date by a random number of days between ``min_days`` and ``max_days``."""
        return cls(
            name,
            fraction,
            col_name,
            lambda value, rand: date_add(
                value, _random_int_between(rand, min_days, max_days)
            ),
        )


def perturb(
    df: DataFrame,
    perturbations: Sequence[Perturbation],
    seed: int,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply at most one perturbation per row, to test whether rules and comparisons detect known faults.

    Returns the ``keep`` columns (all by default), a ``damage`` column holding the perturbation name or ``"none"``,
    and a ``new_<column>`` column for each column targeted by a perturbation.
    """
    thresholds = list(
        accumulate(round(p.share * _SAMPLING_RESOLUTION) for p in perturbations)
    )
    if thresholds and thresholds[-1] > _SAMPLING_RESOLUTION:
        raise ValueError("The shares of the damages add up to more than 1")
    keep = list(df.columns if keep is None else keep)
    projected_df = _with_hash(df, seed).select(
        "_hash",
        *map(quoted, dict.fromkeys([*keep, *(p.column for p in perturbations)])),
    )
    # Number duplicate rows so that each gets its own random value.
    numbered_df = (
        OrderedGroups(projected_df, ["_hash"], projected_df.columns[1:])
        .position("_copy")
        .rows
    )
    rand = pmod(xxhash64("_hash", "_copy"), lit(_SAMPLING_RESOLUTION))
    perturbation_name = coalesce(
        *[
            when(rand < threshold, p.name)
            for threshold, p in zip(thresholds, perturbations)
        ],
        lit("none"),
    )
    perturbed_cols = {}
    for perturbation in perturbations:
        value = column(perturbation.column)
        perturbed_value = when(
            col("damage") == perturbation.name,
            perturbation.change(value, xxhash64("_copy", "_hash")),
        )
        perturbed_cols[perturbation.column] = perturbed_value.otherwise(
            perturbed_cols.get(perturbation.column, value)
        )
    new_cols = [
        value.alias(f"new_{col_name}") for col_name, value in perturbed_cols.items()
    ]
    return numbered_df.withColumn("damage", perturbation_name).select(
        *map(quoted, keep), "damage", *new_cols
    )


def _with_hash(df: DataFrame, seed: int) -> DataFrame:
    return df.withColumn("_hash", xxhash64(lit(seed), *map(quoted, df.columns)))


def _random_int_between(rand: Column, min_value: int, max_value: int) -> Column:
    return (pmod(rand, lit(max_value - min_value + 1)) + min_value).cast("int")
