"""Tests for the semantics of each rule type and the handling of invalid rules."""

from __future__ import annotations

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import assert_same_rows, plan_of
from tieout import RowRules, Rule, scorecard, validate, validate_all
from tieout.frames import create_local_frame
from tieout.operators.validation import rank_failed_rules
from tieout.sources.tables import read_table

NAN = float("nan")


def outcomes(df, rules, *columns):
    return [
        tuple(row[name] for name in columns)
        for row in validate(df, rules).orderBy("rule_id").collect()
    ]


@pytest.mark.parametrize(
    ("data_type", "values", "rule", "violations"),
    [
        ("double", [1.0, None, NAN], Rule("not_null", "v"), 1),
        ("string", ["", None], Rule("not_null", "v"), 1),
        ("string", ["a", "a", "A", None, None], Rule("unique", "v"), 2),
        ("int", [], Rule("unique", "v"), 0),
        ("int", [0, 10, 11, None], Rule("range", "v", min_value=0, max_value=10), 1),
        ("int", [-5, 5], Rule("range", "v", min_value=0), 1),
        ("int", [-5, 5], Rule("range", "v"), 0),
        (
            "int",
            [-5, 5],
            Rule("range", "v", min_value=float("-inf"), max_value=float("inf")),
            0,
        ),
        ("int", [-5, 0, 5, None], Rule("range", "v", min_value=1, max_value=-1), 3),
        ("double", [NAN, 1.0], Rule("range", "v", max_value=10), 1),
        ("string", ["5", "50", "many"], Rule("range", "v", max_value=10), 1),
        (
            "date",
            [date(2024, 12, 31), date(2025, 1, 1)],
            Rule("range", "v", min_value=date(2025, 1, 1)),
            1,
        ),
        ("string", ["xREF1", "ref1", None], Rule("format", "v", pattern="REF[0-9]"), 1),
        ("int", [123, 12], Rule("format", "v", pattern="^[0-9]{3}$"), 1),
        ("int", [1, -1, None], Rule("custom", condition="v > 0"), 1),
        (
            "string",
            ["column_name", "x"],
            Rule("custom", "v", condition="column_name = 'column_name'"),
            1,
        ),
        ("int", [None], {"type": "not_null", "column": "V"}, 1),
    ],
)
def test_violations(spark, data_type, values, rule, violations):
    df = create_local_frame(spark, [(value,) for value in values], f"v {data_type}")
    assert outcomes(df, [rule], "violations", "passed", "error") == [
        (violations, violations == 0, None)
    ]


def test_invalid_rules_do_not_affect_other_rules(spark):
    df = create_local_frame(
        spark, [(1, "12"), (-1, "oops"), (None, "(")], "n int, text string"
    )
    expected = {
        Rule("custom", "n", condition="column_name > 0"): (None, 1),
        Rule("NOT_NULL", "nowhere"): ("unknown_type", 0),
        Rule("unique", "nowhere"): ("missing_column", 0),
        Rule("custom", "nowhere", condition="n > 0"): ("missing_column", 0),
        Rule("format", "text", pattern="["): ("bad_pattern", 0),
        Rule("format", "text"): ("bad_pattern", 0),
        Rule("range", "n", min_value=date(2025, 1, 1)): ("bad_bounds", 0),
        Rule("not_null", "n"): (None, 1),
    }
    bad_conditions = [
        None,
        "",
        "(n > 0 AND",
        "n + 1",
        "text",
        "sum(n) > 0",
        "row_number() OVER (ORDER BY n) = 1",
        "explode(array(true))",
        "other > 0",
        "CAST(text AS int) > 0",
        "1 / (n - 1) > 0",
        "text RLIKE text",
    ]
    expected |= {
        Rule("custom", "n", condition=condition): ("bad_condition", 0)
        for condition in bad_conditions
    }
    assert outcomes(df.repartition(2), expected, "error_code", "violations") == list(
        expected.values()
    )


def test_condition_failures_are_isolated_for_any_error_type(spark):
    df = create_local_frame(
        spark,
        [("rent", 1, "USD"), (None, 2, "EUR")],
        "description string, amount int, code string",
    )
    conditions = [
        "xpath_boolean(description, 'a')",
        "amount > (SELECT id FROM range(2))",
        "array_contains(map_keys(str_to_map(concat(code, ':1,USD:2'))), 'USD')",
    ]
    rules = [
        *(Rule("custom", condition=condition) for condition in conditions),
        Rule("not_null", "description"),
    ]
    assert outcomes(df, rules, "error_code", "violations") == [
        ("bad_condition", 0)
    ] * 3 + [(None, 1)]


def test_corrupt_input_raises_instead_of_reporting_a_rule_error(spark, tmp_path):
    # Arbitrary bytes that are not valid Parquet.
    (tmp_path / "part.parquet").write_bytes(b"not a table at all")
    df = spark.read.schema("n int").parquet(str(tmp_path))
    with pytest.raises(Py4JJavaError):
        validate(df, [Rule("custom", condition="n > 0")])


def test_condition_cannot_reference_dropped_columns(spark):
    df = create_local_frame(spark, [(1, 2)], "kept int, dropped int").drop("dropped")
    assert outcomes(df, [Rule("custom", condition="dropped > 0")], "error_code") == [
        ("bad_condition",)
    ]


def test_column_names_with_special_characters_or_placeholder_collision(spark):
    df = create_local_frame(
        spark, [(None, 1), (-1, 1)], "`net.amount ``x``` int, column_names int"
    )
    name = "net.amount `x`"
    rules = [
        Rule("not_null", name),
        Rule("unique", name),
        Rule("custom", name, condition="column_name > column_names"),
    ]
    assert outcomes(df, rules, "violations") == [(1,), (0,), (1,)]
    shadowed_df = create_local_frame(spark, [(1, -1)], "column_name int, v int")
    assert outcomes(
        shadowed_df, [Rule("custom", "v", condition="column_name > 0")], "violations"
    ) == [(0,)]


def test_rule_names_and_violation_percentages(spark):
    df = create_local_frame(spark, [(None,), (1,), (2,), (3,)], "v int")
    rules = [Rule("not_null", "v"), Rule("unique", "v", name="once")]
    assert outcomes(df, rules, "rule_name", "violation_percentage") == [
        ("not_null_v", 25.0),
        ("once", 0.0),
    ]
    assert (
        outcomes(df.limit(0), rules, "total_rows", "violation_percentage", "passed")
        == [(0, 0.0, True)] * 2
    )


def test_scorecard_bands_quality_gate_and_tables_without_rules(spark):
    df = create_local_frame(spark, [(1, None)], "good int, bad int")
    pass_counts = {"gate": 19, "green": 18, "orange": 14, "red": 13}
    rules = {
        name: [Rule("not_null", "good")] * n + [Rule("not_null", "bad")] * (20 - n)
        for name, n in pass_counts.items()
    }
    tables = dict.fromkeys([*pass_counts, "no rules"], df)
    scores = scorecard(validate_all(tables, rules), tables, overall="ALL")
    assert_same_rows(
        scores,
        [
            ("gate", 1, 20, 19, 1, 1, 95.0, "green", True),
            ("green", 1, 20, 18, 2, 2, 90.0, "green", False),
            ("orange", 1, 20, 14, 6, 6, 70.0, "orange", False),
            ("red", 1, 20, 13, 7, 7, 65.0, "red", False),
            ("no rules", 1, 0, 0, 0, 0, 0.0, "red", False),
            ("ALL", 5, 80, 64, 16, 16, 80.0, "orange", False),
        ],
    )


def test_rank_failed_rules_breaks_ties_by_rule_id(spark):
    df = create_local_frame(spark, [(None, None), (None, 1)], "a int, b int")
    rules = [
        Rule("not_null", "b"),
        Rule("not_null", "a"),
        Rule("not_null", "b"),
        Rule("range", "b"),
    ]
    assert_same_rows(
        rank_failed_rules(validate(df, rules), 2).select("place", "rule_id"),
        [(1, 2), (2, 1)],
    )


def test_examples_are_capped_but_counts_are_not(spark):
    df = spark.range(0, 500, numPartitions=7).selectExpr("id % 250 AS v")
    examples = RowRules(df, [Rule("range", "v", max_value=99)]).examples(
        df, ["v"], limit=3
    )
    assert_same_rows(examples, [(1, 1, 100, 300), (1, 2, 100, 300), (1, 3, 101, 300)])


def test_row_level_rules_use_a_single_scan_with_column_pruning(spark, small_data):
    rules = [
        Rule("not_null", "amount"),
        Rule("range", "amount", min_value=0),
        Rule("format", "currency", pattern="^U"),
    ]
    plan = plan_of(validate(read_table(spark, small_data, "bank_statement"), rules))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<amount:decimal(18,2),currency:string>" in plan
