"""Outlier detection, learned rules and models. Data received before a cutoff is used to train; the rest is scored."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tieout.operators.anomalies import score_anomalies
from tieout.operators.books import JOIN_KEY
from tieout.operators.models import (
    AccountClassifier,
    MatchScorer,
    MissingPostingClassifier,
)
from tieout.operators.outliers import (
    fit_ranges,
    ranges_to_rules,
    find_mad_outliers,
    evaluate_ranges,
)
from tieout.operators.reconciliation import flag_unmatched
from tieout.plans.common import resolve_output_dir, read_books
from tieout.sources.exports import export_results
from tieout.sources.schemas import LEDGER, STATEMENT
from tieout.sources.staging import materialize
from tieout.sources.tables import read_table

TRAINING_CUTOFF = datetime(2025, 6, 1, tzinfo=timezone.utc)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag statement amounts that are outliers for their channel, transaction type and currency."""
    group_by = ["channel", "transaction_type", "currency"]
    amounts = read_table(spark, data_dir, STATEMENT).select(
        "transaction_id", *group_by, "amount"
    )
    return find_mad_outliers(amounts, group_by, "amount")


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all statement lines by how unusual their amount, channel, currency and timing are for their payee."""
    return score_anomalies(read_table(spark, data_dir, STATEMENT))


def learned_range_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Fit expected amount ranges per channel and type, write them to ``rules``, and evaluate them on newer lines."""
    statement = read_table(spark, data_dir, STATEMENT)
    group_by = ["channel", "transaction_type"]
    is_train = col("received_at") < cutoff
    ranges = materialize(fit_ranges(statement.where(is_train), group_by, "amount"))
    export_results(
        ranges_to_rules(ranges, group_by, "amount", STATEMENT),
        f"{resolve_output_dir(spark, output_dir)}/rules",
    )
    return evaluate_ranges(ranges, statement.where(~is_train), group_by, "amount")


def learned_account_coding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict account codes for newer postings, to code new lines and detect miscoded ones. Saves the ``model``."""
    ledger = read_table(spark, data_dir, LEDGER)
    is_train = col("received_at") < cutoff
    model = AccountClassifier.train(
        ledger.where(is_train),
        "account_code",
        f"{resolve_output_dir(spark, output_dir)}/model",
    )
    predictions = model.predict(ledger.where(~is_train))
    return predictions.select(
        "gl_transaction_id",
        "description",
        "account_code",
        "predicted_code",
        "confidence",
    )


def learned_match_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on past labeled reviews to score the match probability of newer or unlabeled pairs. Saves the ``model``."""
    reviews = read_table(spark, data_dir, "match_reviews")
    is_train = (col("queued_at") < cutoff) & isnotnull("is_match")
    model = MatchScorer.train(
        reviews.where(is_train),
        "is_match",
        f"{resolve_output_dir(spark, output_dir)}/model",
    )
    scored = model.score(reviews.where(~is_train), "match_score")
    return scored.selectExpr(
        "review_id", "is_match", "match_score", "match_score >= 0.5 AS predicted_match"
    )


def learned_missing_risk(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict on arrival which statement lines will have no matching posting, to prioritize follow-up."""
    books = read_books(spark, data_dir)
    is_train = col("received_at") < cutoff
    train_df, test_df = (
        flag_unmatched(
            books.statement.where(predicate), books.ledger, [JOIN_KEY], "is_missing"
        )
        for predicate in (is_train, ~is_train)
    )
    scored = MissingPostingClassifier.train(train_df, "is_missing").score(
        test_df, "risk_score"
    )
    return scored.select("transaction_id", JOIN_KEY, "is_missing", "risk_score")
