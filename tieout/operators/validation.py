"""Rule-based data validation: violation counts, scores, invalid rows and trends.

All row-level rules share a single scan and aggregation. Only ``unique`` rules shuffle, and only their target
column. An invalid rule is reported with its error and never affects the results of other rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    unix_date,
    when,
)

from tieout.frames import (
    create_local_frame,
    materialise,
    run_concurrently,
    union_by_name,
)
from tieout.functions.columns import (
    any_of,
    asc_nulls_last,
    column,
    holds,
    labels_where,
    quoted,
    safe_divide,
    total,
)
from tieout.operators.ordering import top_n, top_n_per_group
from tieout.operators.rules import BoundRule, Rule, bind_rules, make_invalid_rule

Rules = Iterable[Rule | Mapping[str, Any]]

# Minimum fraction of rules a dataset must pass to clear the quality gate.
REQUIRED_PASS_RATE = 0.95

# Minimum scores (percentage of rules passed) for the green and orange bands.
GREEN_SCORE = 90
ORANGE_SCORE = 70

EXAMPLES_PER_RULE = 1_000

_RULE_METADATA_SCHEMA = (
    "position int, rule_id bigint, rule_name string, rule_type string, target_column string, error_code string, "
    "error string"
)

# Matches Spark's storage, memory and cluster errors, which must not be attributed to a rule.
_INFRASTRUCTURE_ERROR_PATTERN = re.compile(
    "FAILED_READ_FILE|IOException|FileNotFoundException|OutOfMemory|ExecutorLostFailure|FetchFailed|TaskResultLost"
    "|SPARK_JOB_CANCELLED|SparkContext was shut down"
)


def validate(rows: DataFrame, rules: Rules, dataset: str = "dataset") -> DataFrame:
    """Return one row per rule with its ``violations`` count, ``passed`` flag and, for invalid rules, ``error``.

    The result is lazy unless a condition could raise an error on the data. In that case the counts are computed
    eagerly so that the rule can be isolated and reported as invalid.
    """
    return validate_all({dataset: rows}, {dataset: rules})


def validate_all(
    datasets: Mapping[str, DataFrame], rules: Mapping[str, Rules]
) -> DataFrame:
    """Run ``validate`` on multiple datasets in a single plan, with ``rules`` keyed by dataset name."""
    bound = {name: bind_rules(df, rules.get(name, ())) for name, df in datasets.items()}
    eager_names = [
        name for name in datasets if any(rule.may_raise for rule in bound[name])
    ]
    tasks = [
        partial(_materialize_results, datasets[name], bound[name], name)
        for name in eager_names
    ]
    eager_results = (
        run_concurrently(datasets[eager_names[0]].sparkSession, tasks)
        if eager_names
        else []
    )
    lazy_results = [
        _evaluate_rules(df, bound[name], name)
        for name, df in datasets.items()
        if name not in eager_names
    ]
    return union_by_name([*eager_results, *lazy_results])


def validate_groups(
    rows: DataFrame, rules: Rules, groups: DataFrame, key: str
) -> DataFrame:
    """Validate each group separately, returning one row per rule and ``key`` in ``groups``, including empty groups.

    ``unique`` is checked within each group. A rule that raises an error on any row is invalid for all groups.
    """
    bound = _mark_raising_rules_invalid(rows, bind_rules(rows.drop(key), rules))
    predicates, unique_columns = _tests_by_position(bound)
    duplicate_counts = [
        rows.groupBy(key, column(name).alias("value")).agg(
            (count("*") - 1).alias("violations"), lit(position)
        )
        for position, name in unique_columns.items()
    ]
    partial_counts = [
        _count_violations(rows, predicates, "position", {key: column(key)}),
        groups.select(
            key,
            explode(lit([*predicates, *unique_columns]).cast("array<int>")).alias(
                "position"
            ),
        ),
        *[
            df.toDF(key, "value", "violations", "position").drop("value")
            for df in duplicate_counts
        ],
    ]
    counts = (
        union_by_name(partial_counts)
        .groupBy(key, "position")
        .agg(total("violations").alias("violations"))
    )
    return _with_rule_metadata(counts, bound).drop("position")


def scorecard(
    results: DataFrame,
    datasets: Mapping[str, DataFrame],
    overall: str | None = None,
    required_pass_rate: float = REQUIRED_PASS_RATE,
) -> DataFrame:
    """Return one row per dataset with its score (percentage of rules passed), band and quality gate result.

    ``datasets`` supplies the row counts, so tables without rules are included. ``overall`` names an extra row
    that totals all datasets. A row that violates two rules counts twice in ``total_violations``.
    """
    row_counts = [
        df.agg(lit(name).alias("dataset"), count("*").alias("total_rows"))
        for name, df in datasets.items()
    ]
    metrics = union_by_name(
        [results.select("dataset", "passed", "violations"), *row_counts]
    )
    if overall is not None:
        metrics = metrics.withColumn("dataset", explode(array("dataset", lit(overall))))
    counts = metrics.groupBy("dataset").agg(
        total("total_rows").alias("total_rows"),
        count("passed").cast("int").alias("rules_applied"),
        count_if("passed").cast("int").alias("rules_passed"),
        count_if(~col("passed")).cast("int").alias("rules_failed"),
        total("violations").alias("total_violations"),
    )
    return with_score(counts, required_pass_rate)


def with_score(
    counts: DataFrame, required_pass_rate: float = REQUIRED_PASS_RATE
) -> DataFrame:
    """Add ``validation_score``, ``band`` and ``gate_passed``, derived from the applied and passed rule counts."""
    score = safe_divide(100 * col("rules_passed"), col("rules_applied"))
    band = (
        when(score >= GREEN_SCORE, "green")
        .when(score >= ORANGE_SCORE, "orange")
        .otherwise("red")
    )
    gate_passed = (
        safe_divide(col("rules_passed"), col("rules_applied")) >= required_pass_rate
    )
    return counts.withColumns(
        {"validation_score": score, "band": band, "gate_passed": gate_passed}
    )


def rank_failed_rules(results: DataFrame, limit: int = 10) -> DataFrame:
    """Return the failed rules with the most violations, with a 1-based rank in ``place``."""
    order_by = [desc("violations"), asc("rule_id"), asc("dataset")]
    return top_n(results.where(~col("passed")), order_by, limit)


class RowRules:
    """The row-level rules of a rule set, excluding ``unique`` and invalid rules."""

    def __init__(self, rows: DataFrame, rules: Rules):
        """Dry-run the conditions on ``rows``, reading only the referenced columns, so they cannot fail a job later."""
        bound = _mark_raising_rules_invalid(rows, bind_rules(rows, rules))
        self.usable = sorted(
            (rule for rule in bound if rule.violated is not None),
            key=lambda rule: rule.rule.rule_id,
        )
        self.unusable = [rule for rule in bound if rule.violated is None]

    def left_out(self, spark: SparkSession) -> DataFrame:
        """Return the skipped rules with the reason for each."""
        skipped_rules = [
            (
                bound.rule.rule_id,
                bound.rule.label,
                bound.error_code or "not_row_level",
                bound.error,
            )
            for bound in self.unusable
        ]
        return create_local_frame(
            spark,
            skipped_rules,
            "rule_id bigint, rule_name string, reason string, error string",
        )

    def tag(self, rows: DataFrame) -> DataFrame:
        """Add ``failed_rule_ids``, the IDs of the rules each row violates, in ascending order. Supports streaming."""
        failed_ids = labels_where(
            ((bound.rule.rule_id, bound.violated) for bound in self.usable), "bigint"
        )
        return rows.withColumn("failed_rule_ids", failed_ids)

    def rejects(self) -> Column:
        """Return a predicate that is true for rows that violate any rule."""
        return holds(any_of(bound.violated for bound in self.usable))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the input into accepted rows and rejected rows with their ``failed_rule_ids``. No rows are dropped."""
        return rows.where(~self.rejects()), self.tag(rows.where(self.rejects()))

    def reasons(self) -> Column:
        """Return an array column with the names of the rules each row violates."""
        return labels_where((bound.rule.label, bound.violated) for bound in self.usable)

    def examples(
        self, rows: DataFrame, order_by: Sequence[str], limit: int = EXAMPLES_PER_RULE
    ) -> DataFrame:
        """Return the ``order_by`` columns of each rule's first violating rows, with its total ``violations``."""
        violations = self.tag(rows).select(
            explode("failed_rule_ids").alias("rule_id"), *map(quoted, order_by)
        )
        samples = top_n_per_group(
            violations, ["rule_id"], asc_nulls_last(order_by), limit, "example_no"
        )
        counts = broadcast(self.counts(rows).drop("total_rows"))
        return samples.join(counts, "rule_id").select(
            "rule_id", "example_no", *map(quoted, order_by), "violations"
        )

    def counts(self, rows: DataFrame, **group_by: Column) -> DataFrame:
        """Count ``total_rows`` and ``violations`` per rule and group."""
        predicates = {bound.rule.rule_id: bound.violated for bound in self.usable}
        return _count_violations(rows, predicates, "rule_id", group_by)

    def daily_trend(
        self, rows: DataFrame, day: Column, baseline_days: int = 7
    ) -> DataFrame:
        """Return the violation rate per rule and ``day``, with a rolling baseline over the preceding calendar days."""
        daily_counts = self.counts(rows, day=day)
        window = (
            Window.partitionBy("rule_id")
            .orderBy(unix_date("day"))
            .rangeBetween(-baseline_days, -1)
        )
        return daily_counts.select(
            "rule_id",
            "day",
            "total_rows",
            "violations",
            (100 * col("violations") / col("total_rows")).alias("violation_percentage"),
            (
                100
                * F.sum("violations").over(window)
                / F.sum("total_rows").over(window)
            ).alias("baseline_percentage"),
        )


def _materialize_results(
    rows: DataFrame, bound: Sequence[BoundRule], dataset: str
) -> DataFrame:
    try:
        return materialise(_evaluate_rules(rows, bound, dataset))
    except (PySparkException, Py4JJavaError) as error:
        if _INFRASTRUCTURE_ERROR_PATTERN.search(str(error)):
            raise
    return materialise(
        _evaluate_rules(rows, _mark_raising_rules_invalid(rows, bound), dataset)
    )


def _tests_by_position(
    bound: Sequence[BoundRule],
) -> tuple[dict[int, Column], dict[int, str]]:
    """Return violation predicates (always false for invalid rules) and ``unique`` columns, keyed by rule position."""
    predicates, unique_columns = {}, {}
    for position, bound_rule in enumerate(bound, 1):
        if bound_rule.rule.rule_type == "unique" and bound_rule.error_code is None:
            unique_columns[position] = bound_rule.rule.column
        else:
            predicates[position] = (
                lit(False) if bound_rule.violated is None else bound_rule.violated
            )
    return predicates, unique_columns


def _with_rule_metadata(counts: DataFrame, bound: Sequence[BoundRule]) -> DataFrame:
    metadata = [
        (
            pos,
            item.rule.rule_id,
            item.rule.label,
            item.rule.rule_type,
            item.rule.column,
            item.error_code,
            item.error,
        )
        for pos, item in enumerate(bound, 1)
    ]
    joined = counts.join(
        broadcast(
            create_local_frame(counts.sparkSession, metadata, _RULE_METADATA_SCHEMA)
        ),
        "position",
    )
    return joined.withColumn("passed", F.expr("error_code IS NULL AND violations = 0"))


def _evaluate_rules(
    rows: DataFrame, bound: Sequence[BoundRule], dataset: str
) -> DataFrame:
    predicates, unique_columns = _tests_by_position(bound)
    duplicate_counts = [
        _count_duplicates(rows, name).withColumn("position", lit(pos))
        for pos, name in unique_columns.items()
    ]
    counts = union_by_name(
        [_count_violations(rows, predicates, "position", {}), *duplicate_counts]
    )
    return (
        _with_rule_metadata(counts, bound)
        .withColumn("dataset", lit(dataset))
        .selectExpr(
            "rule_id",
            "dataset",
            "rule_name",
            "rule_type",
            "target_column",
            "total_rows",
            "violations",
            "passed",
            "coalesce(try_divide(100 * violations, total_rows), 0) AS violation_percentage",
            "error_code IS NOT NULL AS has_error",
            "error",
            "error_code",
        )
    )


def _count_violations(
    rows: DataFrame,
    predicates: Mapping[int, Column],
    id_column: str,
    group_by: Mapping[str, Column],
) -> DataFrame:
    """Count violations for all predicates in a single aggregation, then unpivot to one row per group and predicate."""
    flags = {
        f"_test_{index}": predicate
        for index, predicate in enumerate(predicates.values())
    }
    counts = (
        rows.select(*[expr.alias(name) for name, expr in {**group_by, **flags}.items()])
        .groupBy(*group_by)
        .agg(
            count("*").alias("total_rows"),
            *[F.expr(f"count_if({name}) AS {name}") for name in flags],
        )
    )
    map_args = ", ".join(
        f"{predicate_id}, {name}" for predicate_id, name in zip(predicates, flags)
    )
    return counts.selectExpr(
        *group_by,
        "total_rows",
        f"explode(CAST(map({map_args}) AS map<bigint, bigint>)) AS ({id_column}, violations)",
    )


def _count_duplicates(rows: DataFrame, column_name: str) -> DataFrame:
    value_counts = rows.groupBy(column(column_name).alias("value")).agg(
        count("*").alias("copies")
    )
    return value_counts.agg(
        total("copies").alias("total_rows"),
        total(col("copies") - 1).alias("violations"),
    )


def _mark_raising_rules_invalid(
    rows: DataFrame, bound: Sequence[BoundRule]
) -> list[BoundRule]:
    """Find the rules that raise an error on any row by bisecting the candidates, and mark them invalid."""
    errors = _find_rule_errors(rows, [rule for rule in bound if rule.may_raise])
    error_codes = {"custom": "bad_condition", "range": "bad_bounds"}
    return [
        (
            make_invalid_rule(item.rule, error_codes[item.rule.rule_type], errors[item])
            if item in errors
            else item
        )
        for item in bound
    ]


def _find_rule_errors(
    rows: DataFrame, candidates: Sequence[BoundRule]
) -> dict[BoundRule, Exception]:
    """Return the errors of rules that fail in isolation although their columns are readable. Other errors propagate."""
    if not candidates:
        return {}
    try:
        _count_violations(
            rows, dict(enumerate(rule.violated for rule in candidates)), "position", {}
        ).collect()
        return {}
    except (PySparkException, Py4JJavaError) as error:
        if _INFRASTRUCTURE_ERROR_PATTERN.search(str(error)):
            raise
        if len(candidates) == 1:
            rule_text = (
                f"{candidates[0].rule.column} {candidates[0].rule.condition}".lower()
            )
            referenced_columns = [
                quoted(name) for name in rows.columns if name.lower() in rule_text
            ]
            rows.select(*referenced_columns).write.format("noop").mode("append").save()
            return {candidates[0]: error}
    middle = len(candidates) // 2
    return {
        **_find_rule_errors(rows, candidates[:middle]),
        **_find_rule_errors(rows, candidates[middle:]),
    }
