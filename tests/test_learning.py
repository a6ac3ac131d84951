"""Tests that evaluate models on held-out data and search jobs on synthetic cases."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import lpad, translate

from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, records, read_table_rows
from tieout import validate
from tieout.frames import create_local_frame
from tieout.operators.models import AccountClassifier, MatchScorer
from tieout.operators.rules import load_stored_rules
from tieout.plans.learning import jobs
from tieout.plans.matching.jobs import split_payment_search
from tieout.sources.tables import read_table

EARLY_TIMESTAMP = datetime(2000, 1, 1, tzinfo=timezone.utc)


def roc_auc(rows: list[dict], label_col: str, score_col: str) -> float:
    """Return the fraction of positive-negative pairs where the positive scores higher, counting ties as half."""
    positives, negatives = (
        sorted(row[score_col] for row in rows if row[label_col] is label)
        for label in (True, False)
    )
    pair_score = sum(
        bisect.bisect_left(negatives, score) + bisect.bisect_right(negatives, score)
        for score in positives
    )
    return pair_score / 2 / len(positives) / len(negatives)


def test_account_classifier_is_accurate_and_consistent_after_reload(
    spark, medium_data, tmp_path
):
    predicted_df = jobs.learned_account_coding(spark, medium_data, tmp_path)
    labeled_rows = [row for row in records(predicted_df) if row["account_code"]]
    assert sum(
        row["predicted_code"] == row["account_code"] for row in labeled_rows
    ) >= 0.8 * len(labeled_rows)
    assert all(0 <= row["confidence"] <= 1 for row in labeled_rows)
    test_df = read_table(spark, medium_data, "general_ledger").where(
        "received_at >= '2025-06-01'"
    )
    rescored_df = AccountClassifier.load(spark, tmp_path / "model").predict(
        test_df.drop("account_code", "account_name")
    )
    assert_same_rows(
        *[
            df.select("gl_transaction_id", "predicted_code", "confidence")
            for df in (rescored_df, predicted_df)
        ]
    )


def test_account_classifier_supports_ten_thousand_classes(spark, small_data):
    base_df = (
        read_table(spark, small_data, "general_ledger")
        .limit(1)
        .selectExpr("*", "explode(sequence(0, 9999)) AS n")
    )
    code = lpad("n", 4, "0")
    ledger = base_df.withColumns(
        {
            "account_code": code,
            "description": translate(code, "0123456789", "abcdefghij"),
        }
    )
    predicted_df = AccountClassifier.train(ledger, "account_code").predict(
        ledger.where("n IN (7, 2001, 9999)")
    )
    assert_same_rows(
        predicted_df.select("predicted_code"), [("0007",), ("2001",), ("9999",)]
    )


def test_match_scorer_meets_auc_threshold_and_is_consistent_after_reload(
    spark, medium_data, tmp_path
):
    scored_df = jobs.learned_match_scoring(spark, medium_data, tmp_path)
    assert roc_auc(records(scored_df), "is_match", "match_score") >= 0.85
    model = MatchScorer.load(spark, tmp_path / "model")
    reviews = read_table(spark, medium_data, "match_reviews")
    rescored_df = model.score(
        reviews.drop("is_match").join(scored_df.select("review_id"), "review_id"),
        "match_score",
    )
    assert_same_rows(
        *[df.select("review_id", "match_score") for df in (rescored_df, scored_df)]
    )
    null_df = create_local_frame(
        spark, [(None, None)], reviews.select("bank_line", "ledger_line").schema
    )
    assert 0 <= model.score(null_df, "score").first().score <= 1


def test_missing_risk_model_meets_auc_threshold(spark, medium_data):
    assert (
        roc_auc(
            records(jobs.learned_missing_risk(spark, medium_data)),
            "is_missing",
            "risk_score",
        )
        >= 0.68
    )


def test_empty_training_set_yields_neutral_scores_and_null_codes(spark, awkward_data):
    def get_distinct_values(job, column: str) -> set:
        return {
            row[column]
            for row in records(job(spark, awkward_data, cutoff=EARLY_TIMESTAMP))
        }

    assert get_distinct_values(jobs.learned_account_coding, "predicted_code") == {None}
    assert get_distinct_values(jobs.learned_match_scoring, "match_score") == {0.5}
    assert get_distinct_values(jobs.learned_missing_risk, "risk_score") == {0.5}


def test_loads_latest_model_even_with_single_class(spark, awkward_data, tmp_path):
    ledger = read_table(spark, awkward_data, "general_ledger")
    for account in ("5210", "0010"):
        AccountClassifier.train(
            ledger.where(ledger.account_code == account), "account_code", tmp_path
        )
    predicted_df = AccountClassifier.load(spark, tmp_path).predict(ledger)
    assert_same_rows(
        predicted_df.select("predicted_code", "confidence").distinct(), [("0010", 1.0)]
    )


@pytest.mark.parametrize("folder", ["medium_data", "awkward_data"])
def test_saved_range_rules_reproduce_reported_violations(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    ranges = jobs.learned_range_rules(spark, data_dir, tmp_path)
    rules = load_stored_rules(
        spark.read.parquet(f"{tmp_path}/rules"), "bank_statement"
    )["bank_statement"]
    results = validate(
        read_table(spark, data_dir, "bank_statement").where(
            "received_at >= '2025-06-01'"
        ),
        rules,
    )
    assert_same_rows(
        results.select("violations", "has_error"),
        ranges.selectExpr("test_violations", "false"),
    )


def test_injected_anomalies_rank_highest_with_expected_reason(
    spark, small_data, tmp_path, either_size
):
    def make_line(
        week: int,
        payee: str,
        amount: int,
        channel: str,
        txn_id: str = "usual",
        delay: int = 1,
    ) -> dict:
        day = datetime(2025, 1, 6, tzinfo=timezone.utc) + timedelta(weeks=week % 20)
        fields = {
            "description": f"{payee} invoice {week}",
            "amount": Decimal(amount),
            "channel": channel,
        }
        return {
            "transaction_id": txn_id,
            "transaction_date": day.date(),
            "received_at": day + timedelta(delay),
            **fields,
        }

    baseline = [
        make_line(week, *args)
        for week in range(100)
        for args in (("Mill", 20, "ATM"), ("Yard", 5000, "ONLINE"))
    ]
    anomalies = [
        make_line(1, "Mill", 5000, "ATM", "amount"),
        make_line(2, "Yard", 5000, "ATM", "channel"),
        make_line(3, "Mill", 20, "ATM", "delay", delay=20),
    ]
    data_dir = write_tables(
        tmp_path, small_data, {"bank_statement": baseline + anomalies}
    )
    scored_rows = records(jobs.learned_anomaly_scores(spark, data_dir))
    assert len(scored_rows) == 203
    assert {
        (row["transaction_id"], row["main_reason"])
        for row in scored_rows
        if row["anomaly_rank"] <= 3
    } == {(reason, reason) for reason in ("amount", "channel", "delay")}


def test_every_edge_case_line_is_scored_and_ranked(spark, awkward_data):
    scored_df = jobs.learned_anomaly_scores(spark, awkward_data)
    lines = read_table_rows(awkward_data, "bank_statement")
    assert_same_rows(
        scored_df.drop("anomaly_score", "main_reason", "anomaly_rank"), lines
    )
    ranked_rows = scored_df.select("anomaly_score", "anomaly_rank").collect()
    assert all(
        rank == 1 + sum(other_score > score for other_score, _ in ranked_rows)
        for score, rank in ranked_rows
    )


def test_detects_synthetic_split_payments(spark, small_data, tmp_path, either_size):
    day, lines, postings = date(2025, 3, 3), [], []

    def add_case(name: str, amount: int, *parts: dict | int) -> None:
        common_fields = {"description": f"{name} Mills wire", "currency": "USD"}
        line = {
            "transaction_id": name,
            "reference_number": name,
            "transaction_date": day,
            "amount": Decimal(-amount),
        }
        lines.append(common_fields | line)
        for i, part in enumerate(parts):
            overrides = (
                {"debit_amount": Decimal(part)}
                if isinstance(part, int)
                else {"debit_amount": Decimal(10), **part}
            )
            posting = {
                "gl_transaction_id": f"{name}{i}",
                "posting_date": day,
                "credit_amount": Decimal(0),
            }
            postings.append(common_fields | posting | overrides)

    add_case(
        "Pair", 30, 20, {"reference_number": "N/A", "description": " PAIR mills wire"}
    )
    add_case("Many", 820, *range(1, 41))
    add_case("Late", 30, 20, {"posting_date": day + timedelta(3)})
    add_case("Stranger", 30, 10, 20, 7)
    add_case("Cut", 30, 20, {"description": "Cut Mil"})
    add_case("Toolate", 30, 20, {"posting_date": day + timedelta(4)})
    add_case("Foreign", 30, 20, {"currency": "EUR"})
    add_case("Referenced", 30, 20, {"reference_number": "REF1"})
    add_case("Short", 31, 10, 20)
    add_case("Single", 30, 30)
    lines.append(lines[0] | {"transaction_id": "Second claim"})
    tables_with_duplicates = {
        "bank_statement": lines + lines[:2],
        "general_ledger": postings + postings[:5],
    }
    data_dir = write_tables(tmp_path, small_data, tables_with_duplicates)

    splits_df = (
        split_payment_search(spark, data_dir)
        .groupBy("transaction_id", "parts", "matched_on")
        .sum("part_amount")
    )
    expected_splits = [
        ("Pair", 2, 30),
        ("Many", 40, 820),
        ("Late", 2, 30),
        ("Stranger", 2, 30),
    ]
    description_matches = [
        (name, part_count, "description", total)
        for name, part_count, total in expected_splits
    ]
    assert_same_rows(splits_df, [*description_matches, ("Cut", 2, "payee", 30)])


def test_split_payments_sum_to_line_amount_without_reusing_postings(spark, medium_data):
    parts = records(split_payment_search(spark, medium_data))
    amounts_by_line = defaultdict(list)
    for part in parts:
        amounts_by_line[
            part["transaction_id"], part["reference_number"], part["amount"]
        ].append(part["part_amount"])
    assert len(amounts_by_line) >= 10
    assert all(
        len(amounts) >= 2 and sum(amounts) == abs(line[2])
        for line, amounts in amounts_by_line.items()
    )
    assert (
        max(
            Counter(
                (part["gl_transaction_id"], part["part_amount"]) for part in parts
            ).values()
        )
        == 1
    )
