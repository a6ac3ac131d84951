"""Tests for record matching, column comparisons and reconciliation summary counts."""

from __future__ import annotations

import operator
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import support
from tests.support import assert_same_rows, plan_of
from tieout import Comparison, Reconciliation, UnusableComparison, with_gate
from tieout.frames import create_local_frame
from tieout.plans.common import read_books

NAN = float("nan")
MONEY_TYPE = "decimal(18,2)"


def create_frame_pair(spark, left_rows, right_rows, schema="k string, v int"):
    return create_local_frame(spark, left_rows, schema), create_local_frame(
        spark, right_rows, schema
    )


@pytest.mark.parametrize(
    ("types", "a", "b", "flagging", "passing"),
    [
        (
            ("int", "int"),
            100,
            -100,
            ["a:b", "a:b:199"],
            ["a:b:abs", "a:b:opposite", "a:b:inv", "a:b:200"],
        ),
        (
            ("int", "int"),
            100,
            101,
            ["a:b:absolute", "a:b:reverse:200"],
            ["a:b:abs:1", "a:b:opposite:201"],
        ),
        (("double", "double"), 100.01, 100.0, ["a:b:0.01"], ["a:b:0.02"]),
        (("double", "double"), 1000.01, 1000.0, ["a:b"], ["a:b:0.01"]),
        (
            (MONEY_TYPE, MONEY_TYPE),
            Decimal("100.01"),
            Decimal("100"),
            ["a:b:0.009"],
            ["a:b:0.01", "a:b:exact:1e-2"],
        ),
        (
            ("double", "double"),
            NAN,
            NAN,
            ["a:b:0.01"],
            ["a:b", "a:b:abs", "a:b:opposite"],
        ),
        (("double", "double"), 0.0, -0.0, [], ["a:b", "a:b:opposite"]),
        (
            ("bigint", "bigint"),
            -(2**63),
            2**63 - 1,
            ["a:b:5", "a:b:abs"],
            ["a:b:abs:1", "a:b:opposite:1"],
        ),
        (
            ("int", "int"),
            5,
            None,
            [Comparison("a", "b", null_safe=True)],
            ["a:b", "a:b:abs:1"],
        ),
        (("int", "int"), None, None, [], [Comparison("a", "b", null_safe=True)]),
        (("string", "int"), "007", 8, ["a:b"], ["a:b:1"]),
        (("string", "int"), "ATM", 8, [], ["a:b"]),
        (
            ("string", "string"),
            "1",
            "1.0",
            ["a:b", "a:b:abs:5", "bank_a:gl_b"],
            ["k", "bank_k:gl_k"],
        ),
        (("date", "date"), date(2025, 1, 1), date(2025, 1, 2), ["a:b", "a:b:3"], []),
    ],
)
def test_comparisons_flag_expected_discrepancies(spark, types, a, b, flagging, passing):
    left = create_local_frame(spark, [(1, a)], f"k int, a {types[0]}")
    right = create_local_frame(spark, [(1, b)], f"k int, b {types[1]}")
    counts = (
        Reconciliation(left, right, "k", flagging + passing)
        .count_each()
        .orderBy("place")
        .collect()
    )
    assert [row.discrepancies for row in counts] == [1] * len(flagging) + [0] * len(
        passing
    )


@pytest.mark.parametrize(
    "text", ["a:a", "a:b", "a:b:0.5", "a:b:abs", "a:b:opposite:0.01"]
)
def test_comparison_string_round_trips(text):
    assert str(Comparison.of(text)) == text


@pytest.mark.parametrize(
    "text", ["nowhere", "v:nowhere", "v:v:abs:x", "v:v:abs:1:2", "v:day", "k:day"]
)
def test_invalid_comparisons_raise_or_are_skipped(spark, text):
    left, right = create_frame_pair(spark, [], [], "k string, v int, day date")
    with pytest.raises(UnusableComparison):
        Reconciliation(left, right, "k", [text])
    assert (
        Reconciliation(left, right, "k", [text], on_unusable="skip").comparisons == []
    )


def test_unknown_mode_raises_or_falls_back_to_exact(spark):
    left, right = create_frame_pair(spark, [("a", 1)], [("a", -1)])
    with pytest.raises(UnusableComparison):
        Reconciliation(left, right, "k", ["v:v:loose"])
    assert (
        Reconciliation(left, right, "k", ["v:v:loose"], on_unusable="skip")
        .discrepancies()
        .count()
        == 1
    )


def test_status_reflects_row_presence_and_join_keys_are_coalesced(spark):
    left, right = create_frame_pair(
        spark,
        [("a", None), ("", 1), (None, None)],
        [("a", None), ("z", 2), (None, None)],
    )
    assert_same_rows(
        Reconciliation(left, right, "k").classified(),
        [
            ("matched", "a", None, None),
            ("missing_in_source2", "", 1, None),
            ("missing_in_source2", None, None, None),
            ("missing_in_source1", "z", None, 2),
            ("missing_in_source1", None, None, None),
        ],
    )


def test_duplicate_keys_fan_out_and_empty_sources_yield_zero_counts(spark):
    duplicate_recon = Reconciliation(
        *create_frame_pair(spark, [("a", 1), ("a", 2)], [("a", 1), ("a", 2)]),
        "k",
        ["v", "v:v:abs"],
    )
    assert_same_rows(
        with_gate(duplicate_recon.summary()), [(2, 2, 4, 0, 0, 2, 2.0, True)]
    )
    empty_recon = Reconciliation(*create_frame_pair(spark, [], []), "k", ["v"])
    assert_same_rows(with_gate(empty_recon.summary()), [(0, 0, 0, 0, 0, 0, 0.0, False)])
    assert empty_recon.discrepancies().isEmpty()


def test_invalid_arguments_raise_value_error(spark):
    left, right = create_frame_pair(spark, [], [])
    with pytest.raises(ValueError, match="keys"):
        Reconciliation(left, right, "nowhere")
    with pytest.raises(ValueError, match="collide"):
        Reconciliation(left, right, "k", prefixes=("x_", "X_"))
    with pytest.raises(ValueError, match="share no column"):
        Reconciliation.on_common_columns(left, right.toDF("k", "w"), "k")


def test_handles_special_characters_in_column_names_and_mismatched_key_types(
    spark, either_size
):
    left = create_local_frame(
        spark, [("1", 5)] * 20 + [("n/a", 6)], "`ref. no` string, `net amount` int"
    )
    right = create_local_frame(spark, [(1, 7)] * 20, "`ref. no` int, `net amount` int")
    recon = Reconciliation.on_common_columns(left, right, "ref. no")
    assert recon.summary().first()[:6] == (21, 20, 400, 0, 1, 400)
    assert recon.exceptions().count() == 401
    assert_same_rows(recon.missing_in_source2(), [("n/a", 6)])


ROW_STRATEGY = st.tuples(
    st.sampled_from(["hot"] * 6 + ["a", "b", None]),
    *[st.none() | st.integers(-4, 4)] * 3,
)


@pytest.mark.parametrize(
    ("data_type", "second_tolerance"), [("int", None), ("int", 5), ("double", None)]
)
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    st.lists(ROW_STRATEGY, min_size=35, max_size=60),
    st.lists(ROW_STRATEGY, min_size=35, max_size=60),
    st.booleans(),
)
def test_hot_key_counts_match_brute_force(
    spark, data_type, second_tolerance, left, right, null_safe
):
    def has_discrepancy(row1, row2):
        checks = [
            lambda a, b: abs(abs(a) - abs(b)) > 1,
            lambda a, b: abs(a + b) > (second_tolerance or 0),
            operator.ne,
        ]
        mismatches = [
            None not in (a, b) and check(a, b)
            for check, a, b in zip(checks, row1[1:], row2[1:])
        ]
        return any(mismatches) or (null_safe and (row1[3] is None) != (row2[3] is None))

    pairs = [
        (row1, row2)
        for row1, row2 in product(left, right)
        if row1[0] is not None and row1[0] == row2[0]
    ]
    matched_keys = {row1[0] for row1, _ in pairs}
    unmatched_counts = [
        sum(row[0] not in matched_keys for row in side) for side in (right, left)
    ]
    typed_dfs = [
        df.selectExpr("k", *[f"{data_type}({column}) AS {column}" for column in "xyz"])
        for df in create_frame_pair(spark, left, right, "k string, x int, y int, z int")
    ]
    opposite_sign = Comparison("y", "y", "opposite", second_tolerance)
    comparisons = ["x:x:abs:1", opposite_sign, Comparison("z", null_safe=null_safe)]
    with support.settings(spark, {"spark.tieout.hotKeyRows": "12"}):
        summary = Reconciliation(*typed_dfs, "k", comparisons).summary().first()
    assert summary[:6] == (
        len(left),
        len(right),
        len(pairs),
        *unmatched_counts,
        sum(has_discrepancy(*pair) for pair in pairs),
    )


def test_summary_counts_ten_billion_pairs_without_materializing_them(spark):
    df = spark.range(100_000).selectExpr(
        "'N/A' AS k", "CAST(id / 100 AS decimal(18,2)) AS v"
    )
    summary = Reconciliation(df, df, "k", ["v:v:0.01"]).summary().first()
    assert (summary.matched_records, summary.discrepancies) == (
        10**10,
        10**10 - (3 * 100_000 - 2),
    )


def test_summary_plan_has_one_join_no_python_udfs_and_prunes_columns(spark, small_data):
    plan = plan_of(read_books(spark, small_data).reconcile().summary())
    assert plan.count("Join") == 1
    assert "Python" not in plan and "balance" not in plan and "account_name" not in plan
