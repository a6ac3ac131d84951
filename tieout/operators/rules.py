"""Declarative data quality rules and their translation into column expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from tieout.functions.columns import any_of, column, quoted
from tieout.sources.tables import collect_settings_rows

RULE_TYPES = ("not_null", "unique", "range", "format", "custom")

COLUMN_PLACEHOLDER = "column_name"

# Maps each Rule attribute to its column in the stored rule table.
STORED_COLUMNS = {
    "rule_id": "rule_id",
    "name": "rule_name",
    "rule_type": "rule_type",
    "column": "target_column",
    "min_value": "min_value",
    "max_value": "max_value",
    "pattern": "regex_pattern",
    "condition": "sql_condition",
}

_QUOTED_OR_PLACEHOLDER = re.compile(
    rf"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|\b{COLUMN_PLACEHOLDER}\b"""
)


@dataclass(frozen=True)
class Rule:
    """A data quality check on a table. It passes only if there are no violations.

    Violations by rule type:

    * ``not_null``: null values. NaN and empty strings are allowed.
    * ``unique``: every occurrence of a value after the first. Nulls are treated as equal.
    * ``range``: values below ``min_value`` or above ``max_value``; either bound may be omitted. Numeric
      bounds apply only to numbers and to strings that can be cast to a number.
    * ``format``: values that contain no match for the Java regex ``pattern``.
    * ``custom``: rows where the Spark SQL ``condition`` is false; ``column_name`` is a placeholder for
      ``column``. Conditions are executed as code, so accept rules only from users authorised to run SQL.

    For the last three types, a null result is not a violation.
    """

    rule_type: str
    column: str | None = None
    name: str | None = None
    min_value: Any = None
    max_value: Any = None
    pattern: str | None = None
    condition: str | None = None
    rule_id: int | None = None

    @classmethod
    def of(cls, rule: Rule | Mapping[str, Any]) -> Rule:
        """Coerce a rule or a mapping such as ``{"type": "range", "column": "amount", "min_value": 0}`` to a Rule."""
        if isinstance(rule, Rule):
            return rule
        return cls(
            **{
                name: rule.get("type" if name == "rule_type" else name)
                for name in STORED_COLUMNS
            }
        )

    @property
    def label(self) -> str:
        """The rule name, defaulting to ``<rule_type>_<column>``."""
        return f"{self.rule_type}_{self.column}" if self.name is None else self.name

    def as_dict(self) -> dict[str, Any]:
        """Serialise the rule to a dictionary for audit events."""
        params = {
            name: getattr(self, name)
            for name in ("min_value", "max_value", "pattern", "condition")
        }
        non_null_params = {
            name: value for name, value in params.items() if value is not None
        }
        return {
            "name": self.label,
            "type": self.rule_type,
            "column": self.column,
            **non_null_params,
        }


@dataclass(frozen=True, eq=False)
class BoundRule:
    """A rule resolved against a table's schema.

    ``violated`` is true for failing rows. It is None for invalid rules and for ``unique``, which is not a row-level
    check. ``may_raise`` marks expressions that can still raise an error when evaluated on the data.
    """

    rule: Rule
    violated: Column | None = None
    may_raise: bool = False
    error_code: str | None = None
    error: str | None = None


def make_invalid_rule(rule: Rule, error_code: str, error: object) -> BoundRule:
    """Return a BoundRule marked as invalid, keeping the first line of the error message."""
    message = (
        error.java_exception.getMessage() if isinstance(error, Py4JJavaError) else error
    )
    return BoundRule(
        rule, error_code=error_code, error=str(message).strip().partition("\n")[0]
    )


def load_stored_rules(rules_df: DataFrame, *datasets: str) -> dict[str, list[Rule]]:
    """Load each dataset's rules from the rule table, ordered by ``rule_id``."""
    rules = {dataset: [] for dataset in datasets}
    for row in sorted(
        collect_settings_rows(rules_df.where(col("dataset").isin(*datasets))),
        key=lambda row: row.rule_id,
    ):
        rules[row.dataset].append(
            Rule(**{attr: row[col_name] for attr, col_name in STORED_COLUMNS.items()})
        )
    return rules


def expand_templates(
    df: DataFrame, templates: Mapping[type, Mapping[str, str]]
) -> list[Rule]:
    """Create a custom rule for each column and each named condition template defined for its data type."""
    return [
        Rule("custom", field.name, name, condition=condition)
        for field in df.schema
        for data_type, conditions in templates.items()
        if isinstance(field.dataType, data_type)
        for name, condition in conditions.items()
    ]


def bind_rules(
    df: DataFrame, rules: Iterable[Rule | Mapping[str, Any]]
) -> list[BoundRule]:
    """Resolve rules against the schema without reading data. A missing rule id defaults to its 1-based position."""
    # Use an empty DataFrame: on the original plan, a condition could also resolve against columns dropped upstream.
    empty_df = df.sparkSession.createDataFrame([], df.schema)
    rules_with_ids = [
        replace(rule, rule_id=position) if rule.rule_id is None else rule
        for position, rule in enumerate(map(Rule.of, rules), 1)
    ]
    return [_bind(empty_df, rule) for rule in rules_with_ids]


def _bind(empty_df: DataFrame, rule: Rule) -> BoundRule:
    if rule.rule_type not in RULE_TYPES:
        return make_invalid_rule(
            rule, "unknown_type", f"Unknown rule type {rule.rule_type!r}"
        )
    field = _find_field(empty_df, rule.column)
    if field is None and (rule.rule_type != "custom" or rule.column is not None):
        return make_invalid_rule(
            rule, "missing_column", f"The table has no column {rule.column!r}"
        )
    if rule.rule_type == "not_null":
        return BoundRule(rule, column(field.name).isNull())
    if rule.rule_type == "range":
        return _bind_range(empty_df, rule, field)
    if rule.rule_type == "format":
        return _bind_format(empty_df, rule, field)
    if rule.rule_type == "custom":
        return _bind_custom(empty_df, rule)
    return BoundRule(rule)


def _find_field(empty_df: DataFrame, name: str | None) -> StructField | None:
    """Look up a schema field by name. The lookup is case-insensitive, like Spark's column resolution."""
    return next(
        (
            field
            for field in empty_df.schema
            if name is not None and field.name.lower() == name.lower()
        ),
        None,
    )


def _bind_range(empty_df: DataFrame, rule: Rule, field: StructField) -> BoundRule:
    bounds = [bound for bound in (rule.min_value, rule.max_value) if bound is not None]
    has_numeric_bounds = all(hasattr(bound, "__float__") for bound in bounds)
    value = column(field.name)
    if has_numeric_bounds and isinstance(field.dataType, StringType):
        value = value.try_cast("double")
    elif has_numeric_bounds and not isinstance(field.dataType, NumericType):
        return BoundRule(rule, lit(False))
    below_min = [] if rule.min_value is None else [value < rule.min_value]
    above_max = [] if rule.max_value is None else [value > rule.max_value]
    violated = any_of(below_min + above_max)
    if has_numeric_bounds:
        return BoundRule(rule, violated)
    try:
        empty_df.where(violated)
    except PySparkException as error:
        return make_invalid_rule(rule, "bad_bounds", error)
    return BoundRule(rule, violated, may_raise=True)


def _bind_format(empty_df: DataFrame, rule: Rule, field: StructField) -> BoundRule:
    if rule.pattern is None:
        return make_invalid_rule(rule, "bad_pattern", "The rule has no pattern")
    try:
        empty_df.sparkSession._jvm.java.util.regex.Pattern.compile(rule.pattern)
    except PySparkException as error:
        return make_invalid_rule(rule, "bad_pattern", error)
    return BoundRule(rule, ~column(field.name).cast("string").rlike(rule.pattern))


def _bind_custom(empty_df: DataFrame, rule: Rule) -> BoundRule:
    if rule.condition is None:
        return make_invalid_rule(rule, "bad_condition", "The rule has no condition")
    sql = rule.condition
    if rule.column is not None and COLUMN_PLACEHOLDER not in empty_df.columns:
        sql = _QUOTED_OR_PLACEHOLDER.sub(
            lambda match: (
                quoted(rule.column) if match[0] == COLUMN_PLACEHOLDER else match[0]
            ),
            sql,
        )
    try:
        condition = expr(sql)
        # A filter accepts only row-level predicates, so this rejects aggregates, window functions and generators.
        result_types = [
            field.dataType
            for field in empty_df.where(condition).select(condition).schema
        ]
    except (PySparkException, Py4JJavaError) as error:
        return make_invalid_rule(rule, "bad_condition", error)
    if result_types != [BooleanType()]:
        return make_invalid_rule(
            rule, "bad_condition", "The condition isn't a true-or-false test"
        )
    return BoundRule(rule, ~condition, may_raise=True)
