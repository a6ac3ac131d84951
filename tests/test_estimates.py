"""Test approximate aggregates against exact results, and samples against their target proportions."""

from __future__ import annotations

import bisect
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.awkward_tables import write_tables
from tests.support import (
    assert_same_rows,
    to_multiset,
    connect_duckdb,
    records,
    read_table_rows,
)
from tieout.operators.sampling import Perturbation, exact_sample, perturb
from tieout.plans.profiling import jobs
from tieout.sources.tables import read_table

STATEMENT = "bank_statement"
LEDGER = "general_ledger"


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def values(data_dir: str, table: str, column: str) -> list:
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT {column} FROM {table}")
        .to_arrow_table()[0]
        .to_pylist()
    )


def test_distinct_estimates(spark, data):
    estimates = records(jobs.approx_distinct_profile(spark, data))
    assert len(estimates) == 21
    for row in estimates:
        column_values = values(data, row["dataset"], row["column_name"])
        assert row["distinct_estimate"] <= row["total_rows"] == len(column_values)
        assert row["distinct_estimate"] == pytest.approx(
            len(set(column_values)), rel=0.03
        )


def test_heavy_hitter_estimates(spark, data):
    estimates = {
        tuple(row[:3]): row.rows_estimate
        for row in jobs.approx_heavy_keys(spark, data).collect()
    }
    for table, id_column in jobs.ID_COLUMNS.items():
        for column in (id_column, "reference_number"):
            counts = Counter(values(data, table, column))
            total_rows = counts.total()
            for value, count in counts.items():
                estimate = estimates.pop((table, column, value), None)
                if estimate is None:
                    assert value is None or count < 0.003 * total_rows
                else:
                    assert (
                        value is not None
                        and count >= 0.002 * total_rows
                        and abs(estimate - count) <= 0.001 * total_rows
                    )
    assert not estimates


def test_key_overlap(spark, data):
    sources = [
        [
            (f"{row['received_at']:%Y-%m}", row["reference_number"])
            for row in read_table_rows(data, table)
        ]
        for table in (STATEMENT, LEDGER)
    ]
    estimates = records(jobs.approx_key_overlap(spark, data))
    assert sorted(row["through_month"] for row in estimates) == sorted(
        {month for source in sources for month, _ in source}
    )
    for row in estimates:
        bank_keys, ledger_keys = (
            {key for month, key in source if month <= row["through_month"]} - {None}
            for source in sources
        )
        assert [row["bank_keys"], row["ledger_keys"], row["all_keys"]] == pytest.approx(
            [len(bank_keys), len(ledger_keys), len(bank_keys | ledger_keys)], rel=0.03
        )
        assert row["shared_keys"] == pytest.approx(
            len(bank_keys & ledger_keys), abs=0.04 * len(bank_keys | ledger_keys)
        )


def test_approx_missing_key_detection(spark, data, either_size):
    ledger_keys = {None, *values(data, LEDGER, "reference_number")}
    missing_counts = Counter(
        key
        for key in values(data, STATEMENT, "reference_number")
        if key not in ledger_keys
    )
    reported_counts = dict(jobs.approx_missing_screen(spark, data).collect())
    assert reported_counts.items() <= missing_counts.items()
    assert len(missing_counts) - len(reported_counts) <= max(
        2, 0.01 * len(missing_counts)
    )


def assert_gap_quantiles(spark, data_dir: str) -> None:
    gaps_sql = """
        SELECT b.currency, abs(abs(amount) - abs(debit_amount::DECIMAL(19, 2) - credit_amount)) AS gap
        FROM bank_statement b JOIN general_ledger USING (reference_number) WHERE gap > 0 ORDER BY gap"""
    exact_gaps = defaultdict(list)
    for currency, gap in connect_duckdb(data_dir).sql(gaps_sql).fetchall():
        exact_gaps[currency].append(gap)
    estimates = jobs.approx_gap_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(exact_gaps)
    for currency, percentile, count, estimate in estimates:
        min_rank = bisect.bisect_left(exact_gaps[currency], estimate) + 1
        max_rank = bisect.bisect_right(exact_gaps[currency], estimate)
        rank_tolerance = 0.005 * count + 1
        assert count == len(exact_gaps[currency]) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_gap_quantiles(spark, data):
    assert_gap_quantiles(spark, data)


def test_gap_quantiles_on_skewed_key_with_mostly_equal_amounts(
    spark, small_data, tmp_path
):
    rng = random.Random(5)

    def make_rows(amount_column: str) -> list[dict]:
        amounts = [Decimal(rng.randrange(10**6)) / 100 for _ in range(520)] + [
            Decimal(777)
        ] * 1300
        return [
            {
                "reference_number": "N/A",
                amount_column: value,
                "credit_amount": Decimal(0),
            }
            for value in amounts
        ]

    data_dir = write_tables(
        tmp_path,
        small_data,
        {STATEMENT: make_rows("amount"), LEDGER: make_rows("debit_amount")},
    )
    assert_gap_quantiles(spark, data_dir)


def test_sample_has_exact_size_and_preserves_distribution(spark, data):
    statement = read_table_rows(data, STATEMENT)
    sample = records(jobs.sample_rows(spark, data))
    assert len(sample) == len(statement) * 85 // 100 and not to_multiset(
        sample
    ) - to_multiset(statement)
    for column in ("channel", "transaction_date", "reference_number"):
        sample_counts = Counter(row[column] for row in sample)
        for value, count in Counter(row[column] for row in statement).items():
            assert abs(sample_counts[value] - 0.85 * count) <= 2 + 2.5 * math.sqrt(
                count
            )


def test_perturbations_match_expected_rates_and_change_only_target_column(spark, data):
    rows = records(jobs.perturb_columns(spark, data))
    columns = ("transaction_id", "transaction_date", "amount")
    assert_same_rows(
        *[
            [[row[column] for column in columns] for row in dataset]
            for dataset in (rows, read_table_rows(data, STATEMENT))
        ]
    )
    perturbation_counts = Counter(row["damage"] for row in rows)
    expected_rates = {
        "null_id": 0.05,
        "null_amount": 0.03,
        "duplicate_id": 0.02,
        "shift_amount": 0.1,
        "delay_date": 0.05,
    }
    for perturbation, rate in expected_rates.items():
        assert abs(
            perturbation_counts[perturbation] - rate * len(rows)
        ) <= 2 + 5 * math.sqrt(rate * len(rows))

    min_id = min(filter(None, (row["transaction_id"] for row in rows)), default=None)
    for row in rows:
        old, new = (
            [row[prefix + column] for column in columns] for prefix in ("", "new_")
        )
        if row["damage"] == "delay_date" and old[1]:
            assert 1 <= (new[1] - old[1]).days <= 3
            old[1] = new[1]
        if row["damage"] == "shift_amount" and old[2] is not None:
            assert Decimal("0.10") <= new[2] - old[2] <= 10
            old[2] = new[2]
        old[0] = {"null_id": None, "duplicate_id": min_id}.get(row["damage"], old[0])
        old[2] = None if row["damage"] == "null_amount" else old[2]
        assert new == old


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(
    spark, awkward_data, request
):
    df = read_table(spark, awkward_data, STATEMENT)
    perturbations = [Perturbation.overwrite("lost", 0.5, "currency")]
    sample = to_multiset(exact_sample(df, 0.3, seed=1))
    perturbed = to_multiset(perturb(df, perturbations, seed=1))
    assert to_multiset(exact_sample(df, 0.3, seed=2)) != sample
    request.getfixturevalue("as_if_large")
    repartitioned_df = df.repartition(5, "balance").sortWithinPartitions("description")
    assert to_multiset(exact_sample(repartitioned_df, 0.3, seed=1)) == sample
    assert to_multiset(perturb(repartitioned_df, perturbations, seed=1)) == perturbed


def test_duplicate_rows_are_sampled_individually(spark):
    duplicates_df = spark.range(1000).selectExpr("'same' AS v")
    assert exact_sample(duplicates_df, 0.857, seed=1).count() == 857
    assert (
        400
        < perturb(duplicates_df, [Perturbation.overwrite("lost", 0.5, "v")], seed=1)
        .where("new_v IS NULL")
        .count()
        < 600
    )
