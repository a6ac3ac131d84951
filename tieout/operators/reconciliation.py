"""Reconcile two tables by join key into matched, missing and discrepant records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, count_if, lit, posexplode, when
from pyspark.sql.types import StringType

from tieout.frames import union_by_name
from tieout.functions.columns import (
    all_not_null,
    any_of,
    unpivot,
    column,
    labels_where,
    quoted,
    safe_divide,
    total,
)
from tieout.operators.comparisons import (
    BoundComparison,
    Comparison,
    JoinSide,
    bind_comparisons,
)
from tieout.operators.pair_counts import Checks, compute_partial_pair_counts
from tieout.operators.skew import balanced_join, count_rows_per_key, lookup_join

MATCHED = "matched"
MISSING_IN_SOURCE1 = "missing_in_source1"
MISSING_IN_SOURCE2 = "missing_in_source2"
DISCREPANCY = "discrepancy"

# The match rate that a reconciliation is expected to reach.
EXPECTED_MATCH_RATE = 0.90

SUMMARY_COUNTS = (
    "total_records_source1",
    "total_records_source2",
    "matched_records",
    MISSING_IN_SOURCE1,
    MISSING_IN_SOURCE2,
    "discrepancies",
)
SUMMARY_COLUMNS = (*SUMMARY_COUNTS, "match_rate")

Comparisons = Iterable[Comparison | str]


class Reconciliation:
    """Reconcile two tables with an equi-join and expose views of the result as DataFrames.

    Null keys never match, and a key duplicated on both sides produces the Cartesian product of its rows. A row found
    only in source 2 is "missing in source 1", and vice versa. A pair flagged by any comparison is discrepant but
    still counts as matched. In joined rows, join keys keep their names and other columns get their side's prefix.
    """

    def __init__(
        self,
        source1: DataFrame,
        source2: DataFrame,
        keys: Sequence[str] | str,
        comparisons: Comparisons = (),
        *,
        prefixes: tuple[str, str] = ("bank_", "gl_"),
        on_unusable: str = "raise",
    ):
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        if not self.keys or not set(self.keys) <= set(source1.columns) & set(
            source2.columns
        ):
            raise ValueError(
                f"The keys {self.keys} must be one or more columns that both sources have"
            )
        self.source1, self.source2 = _align_key_types(source1, source2, self.keys)
        self._sides = (
            JoinSide(self.source1.schema, prefixes[0], self.keys),
            JoinSide(self.source2.schema, prefixes[1], self.keys),
        )
        self._on_unusable = on_unusable
        self._columns = self.keys + [
            side.joined_name(name)
            for side in self._sides
            for name in side.schema.names
            if name not in self.keys
        ]
        names = [
            name.lower() for name in ("status", "failed_comparisons", *self._columns)
        ]
        if len(set(names)) < len(names):
            raise ValueError(
                f"Column names collide: {sorted({name for name in names if names.count(name) > 1})}"
            )
        self.prefixed1, self.prefixed2 = (
            source.toDF(*map(side.joined_name, source.columns))
            for source, side in zip((self.source1, self.source2), self._sides)
        )
        self.comparisons = self.bind(comparisons)

    @classmethod
    def on_common_columns(
        cls,
        source1: DataFrame,
        source2: DataFrame,
        keys: Sequence[str] | str,
        **options,
    ) -> Reconciliation:
        """Create a reconciliation with an exact comparison for each shared non-key column, in alphabetical order."""
        shared = sorted(
            set(source1.columns)
            & set(source2.columns) - ({keys} if isinstance(keys, str) else set(keys))
        )
        if not shared:
            raise ValueError(
                "The sources share no column to compare; name the comparisons instead"
            )
        return cls(
            source1, source2, keys, [Comparison(name) for name in shared], **options
        )

    def bind(self, comparisons: Comparisons) -> list[BoundComparison]:
        """Resolve additional comparisons against both source schemas, for use with ``count_flagged``."""
        return bind_comparisons(comparisons, *self._sides, self._on_unusable)

    def classified(self) -> DataFrame:
        """Return the full outer join of the sources with each row's match ``status``."""
        left = self.prefixed1.withColumn("_in_1", lit(True))
        right = self.prefixed2.withColumn("_in_2", lit(True))
        status = pairing_status(col("_in_1").isNotNull(), col("_in_2").isNotNull())
        return balanced_join(left, right, self.keys, "full").select(
            status.alias("status"), *map(quoted, self._columns)
        )

    def matched(self) -> DataFrame:
        """Return all matched pairs, including those with discrepancies."""
        return balanced_join(self.prefixed1, self.prefixed2, self.keys)

    def missing_in_source1(self) -> DataFrame:
        """Return the unmatched rows of source 2, unchanged."""
        return unpaired(self.source2, self.source1, self.keys)

    def missing_in_source2(self) -> DataFrame:
        """Return the unmatched rows of source 1, unchanged."""
        return unpaired(self.source1, self.source2, self.keys)

    def discrepancies(self) -> DataFrame:
        """Return the discrepant pairs with the names of their ``failed_comparisons``."""
        return (
            self.matched()
            .where(self._is_discrepant())
            .withColumn("failed_comparisons", self._failed())
        )

    def observed(self) -> tuple[DataFrame, Observation]:
        """Return ``classified()`` and an Observation that holds its counts after an action completes.

        This lets a job write rows and report the summary from a single join. The action must not shuffle the rows
        again, because Spark would double-count the metrics of a retried stage.
        """
        observation = Observation()
        return (
            self.classified().observe(observation, *self.status_counts()),
            observation,
        )

    def status_counts(self) -> list[Column]:
        """Return aggregates over classified rows that count pairs, unmatched rows per side and discrepancies."""
        status = col("status")
        conditions = {
            "matched_records": status == MATCHED,
            MISSING_IN_SOURCE1: status == MISSING_IN_SOURCE1,
            MISSING_IN_SOURCE2: status == MISSING_IN_SOURCE2,
            "discrepancies": (status == MATCHED) & self._is_discrepant(),
        }
        return [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]

    def exceptions(self, classified: DataFrame | None = None) -> DataFrame:
        """Return unmatched rows and discrepant pairs (with status ``discrepancy``) from a single join."""
        is_matched = col("status") == MATCHED
        return (
            (self.classified() if classified is None else classified)
            .where(~is_matched | self._is_discrepant())
            .withColumn(
                "failed_comparisons",
                when(is_matched, self._failed()).otherwise(array()),
            )
            .withColumn(
                "status", when(is_matched, DISCREPANCY).otherwise(col("status"))
            )
        )

    def result_sets(self, classified: DataFrame) -> dict[str, DataFrame]:
        """Split classified rows into four named result sets. If the input is materialized, the join runs only once."""
        pairs = classified.where(col("status") == MATCHED).drop("status")

        def select_source_rows(status: str, side: JoinSide) -> DataFrame:
            source_cols = [
                column(side.joined_name(name)).alias(name) for name in side.schema.names
            ]
            return classified.where(col("status") == status).select(*source_cols)

        return {
            MATCHED: pairs,
            "discrepancies": pairs.where(self._is_discrepant()),
            MISSING_IN_SOURCE1: select_source_rows(MISSING_IN_SOURCE1, self._sides[1]),
            MISSING_IN_SOURCE2: select_source_rows(MISSING_IN_SOURCE2, self._sides[0]),
        }

    def summary(self, by: Sequence[str] = ()) -> DataFrame:
        """Return counts of source rows, matched pairs, unmatched rows and discrepancies, plus the ``match_rate``.

        The result has a single row, or one per group if ``by`` is given. The ``by`` columns must exist in both
        sources, and matched pairs are grouped by their source 1 values.
        """
        group_cols = [[side.joined_name(name) for name in by] for side in self._sides]
        checks = {"discrepancies": self.comparisons}
        counts = compute_partial_pair_counts(
            self.prefixed1, self.prefixed2, self.keys, checks, *group_cols
        ).select(
            *[
                when(col("right_only") > 0, column(right))
                .otherwise(column(left))
                .alias(name)
                for name, left, right in zip(by, *group_cols)
            ],
            col("pairs").alias("matched_records"),
            col("right_only").alias(MISSING_IN_SOURCE1),
            col("left_only").alias(MISSING_IN_SOURCE2),
            "discrepancies",
        )
        # Join fanout duplicates rows, so compute the totals from the sources.
        source_counts = [
            source.select(*map(quoted, by), lit(1).alias(name))
            for source, name in zip((self.source1, self.source2), SUMMARY_COUNTS)
        ]
        grouped = union_by_name([counts, *source_counts]).groupBy(*map(quoted, by))
        return with_match_rate(
            grouped.agg(*[total(name).alias(name) for name in SUMMARY_COUNTS])
        )

    def status_distribution(self) -> DataFrame:
        """Return ``records`` and ``share`` for each of the three statuses, using per-key counts instead of a join."""
        is_matched = (
            all_not_null(self.keys) & (col("_left_rows") > 0) & (col("_right_rows") > 0)
        )
        aggs = {
            MATCHED: total(when(is_matched, col("_left_rows") * col("_right_rows"))),
            MISSING_IN_SOURCE1: total(when(~is_matched, col("_right_rows"))),
            MISSING_IN_SOURCE2: total(when(~is_matched, col("_left_rows"))),
        }
        per_key = count_rows_per_key(self.keys, self.source1, self.source2)
        counts = per_key.agg(*[count.alias(status) for status, count in aggs.items()])
        total_missing = col(MISSING_IN_SOURCE1) + col(MISSING_IN_SOURCE2)
        total_records = col(MATCHED) + total_missing
        shares = [
            {
                "status": name,
                "records": col(name),
                "share": safe_divide(col(name), total_records),
            }
            for name in aggs
        ]
        return counts.select(unpivot(shares), total_missing.alias("total_missing"))

    def count_flagged(
        self, checks: Checks, by: Sequence[str] = (), how: str = "inner"
    ) -> DataFrame:
        """Count ``matched_records`` and, per named check, the pairs flagged by any of its comparisons, in one join.

        The result has a single row, or one per group if ``by`` lists columns of source 1. A left join also counts
        rows missing in source 2, and a full join counts rows missing on either side.
        """
        group_cols = [self._sides[0].joined_name(name) for name in by]
        counts = compute_partial_pair_counts(
            self.prefixed1, self.prefixed2, self.keys, checks, group_cols, how=how
        )
        aliases = {"pairs": "matched_records"}
        if how != "inner":
            aliases["left_only"] = MISSING_IN_SOURCE2
        if how == "full":
            aliases["right_only"] = MISSING_IN_SOURCE1
        sums = [
            total(column(name)).alias(aliases.get(name, name))
            for name in (*aliases, *checks)
        ]
        return counts.groupBy(
            *[column(group_col).alias(name) for group_col, name in zip(group_cols, by)]
        ).agg(*sums)

    def count_each(self) -> DataFrame:
        """Return one row per comparison: its 0-based index (``place``), name, pair count and own discrepancy count."""
        checks = {
            f"check_{index}": [comparison]
            for index, comparison in enumerate(self.comparisons)
        }
        flagged = posexplode(array(*checks)).alias("place", "discrepancies")
        name = lit([comparison.name for comparison in self.comparisons])[
            col("place")
        ].alias("comparison_name")
        counts = self.count_flagged(checks).select("matched_records", flagged)
        return counts.select("place", name, "matched_records", "discrepancies")

    def _is_discrepant(self) -> Column:
        return any_of(comparison.flag for comparison in self.comparisons)

    def _failed(self) -> Column:
        return labels_where(
            (comparison.name, comparison.flag) for comparison in self.comparisons
        )


def pairing_status(in_source1: Column, in_source2: Column) -> Column:
    """Return the match status based on which sources contain the record."""
    return (
        when(~in_source1, MISSING_IN_SOURCE1)
        .when(~in_source2, MISSING_IN_SOURCE2)
        .otherwise(MATCHED)
    )


def verdict(pairs_col: str, discrepant_col: str) -> Column:
    """Classify a row by its pair counts: missing if it has no pairs, discrepant if any pair is, otherwise agreed."""
    return (
        when(col(pairs_col) == 0, "missing")
        .when(col(discrepant_col) > 0, "discrepant")
        .otherwise("agreed")
    )


def with_match_rate(counts: DataFrame) -> DataFrame:
    """Add ``match_rate``: pairs / (source 1 rows + rows missing in source 1). It can exceed 1 with duplicate keys."""
    expected_count = col("total_records_source1") + col(MISSING_IN_SOURCE1)
    return counts.withColumn(
        "match_rate", safe_divide(col("matched_records"), expected_count)
    )


def with_gate(
    summary: DataFrame, min_match_rate: float = EXPECTED_MATCH_RATE
) -> DataFrame:
    """Add ``gate_passed``, which is true when the match rate is at least ``min_match_rate``."""
    return summary.withColumn("gate_passed", col("match_rate") >= min_match_rate)


def unpaired(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the unmatched rows, whose join key is null or absent from ``other_df``."""
    return lookup_join(
        df, other_df.select(*map(quoted, keys)).distinct(), keys, "left_anti"
    )


def flag_unmatched(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str = "is_open"
) -> DataFrame:
    """Add a boolean column that is true for rows with no match in ``other_df``."""
    other_keys = (
        other_df.select(*map(quoted, keys)).distinct().withColumn(flag_col, lit(False))
    )
    return lookup_join(df, other_keys, keys).withColumn(
        flag_col, column(flag_col).isNull()
    )


def _align_key_types(
    source1: DataFrame, source2: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast a join key to string on both sides if it is a string on only one, as can happen with schema inference."""
    casts = {
        key: column(key).cast("string")
        for key in keys
        if isinstance(source1.schema[key].dataType, StringType)
        != isinstance(source2.schema[key].dataType, StringType)
    }
    return (
        (source1.withColumns(casts), source2.withColumns(casts))
        if casts
        else (source1, source2)
    )
