"""Unsupervised anomaly detection for statement lines that are unusual for their payee."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    datediff,
    dayofweek,
    desc,
    lit,
    log2,
    signum,
    struct,
    upper,
    when,
)

from tieout.functions.columns import unpivot
from tieout.functions.dates import to_utc_date
from tieout.functions.money import magnitude_bucket
from tieout.functions.text import payee
from tieout.operators.skew import lookup_join
from tieout.sources.staging import materialize

# Pseudo-count for smoothing each payee's distribution: the global prior weighs as much as this many lines.
PRIOR_LINES = 10


def score_anomalies(statement: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``main_reason`` and ``anomaly_rank`` (1 is the most anomalous) to each line.

    The model is a frequency table. For each feature (amount, channel, currency, weekday and arrival delay), it finds
    the leave-one-out frequency of the line's value for its payee, smoothed towards the global frequency to handle
    payees with few lines. The score is the sum of the features' surprisal in bits, rounded to three decimal places.
    Equal scores share a rank. Nulls contribute nothing, since the validation rules detect missing values.
    """
    features = {
        name: value.cast("string") for name, value in _feature_columns().items()
    }
    payee_name = coalesce(payee("description"), lit("")).alias("payee")
    lines = statement.withColumn(
        "_mix",
        struct(payee_name, *[value.alias(name) for name, value in features.items()]),
    )
    scored = materialize(
        lookup_join(
            lines, _score_feature_combinations(lines, list(features)), ["_mix"]
        ).drop("_mix")
    )
    return scored.join(broadcast(_rank_scores(scored)), "anomaly_score").select(
        *scored.columns, "anomaly_rank"
    )


def _feature_columns() -> dict[str, Column]:
    delay = datediff(to_utc_date("received_at"), "transaction_date")
    sign = when(upper("transaction_type") == "DEBIT", -1).otherwise(1)
    return {
        "amount": sign * magnitude_bucket(col("amount")),
        "channel": col("channel"),
        "currency": col("currency"),
        "weekday": dayofweek("transaction_date"),
        "delay": signum(delay) * magnitude_bucket(delay),
    }


def _score_feature_combinations(
    lines: DataFrame, feature_names: list[str]
) -> DataFrame:
    """Compute the score and main reason for each distinct combination of payee and feature values (``_mix``)."""
    # Wrap values in an array to make the joins null-safe.
    unpivoted = unpivot(
        {"trait": name, "value": array(f"_mix.{name}")} for name in feature_names
    )
    observations = materialize(lines.groupBy("_mix").count()).select(
        "_mix", "_mix.payee", "count", unpivoted
    )

    def with_line_count(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        return lookup_join(
            df,
            materialize(counts.groupBy(*keys).agg(F.sum("own").alias(name))),
            keys,
            keys_like=counts,
        )

    feature_keys = ["payee", "trait", "value"]
    counts = materialize(
        observations.groupBy(*feature_keys).agg(F.sum("count").alias("own"))
    )
    with_totals = with_line_count(
        with_line_count(counts, ["trait", "value"], "everybody"),
        ["payee", "trait"],
        "of_payee",
    )
    global_frequency = col("everybody") / max(lines.count(), 1)
    probability = (col("own") - 1 + PRIOR_LINES * global_frequency) / (
        col("of_payee") - 1 + PRIOR_LINES
    )
    # Cast to decimal so the score doesn't depend on summation order.
    surprisal = (
        when(col("value")[0].isNull(), 0.0)
        .otherwise(-log2(probability))
        .cast("decimal(15,9)")
    )
    feature_scores = lookup_join(
        observations,
        materialize(with_totals.select(*feature_keys, surprisal.alias("bits"))),
        feature_keys,
    )
    score = F.round(F.sum("bits"), 3).cast("double")
    reason = F.max(struct("bits", "trait"))["trait"]
    return feature_scores.groupBy("_mix").agg(
        score.alias("anomaly_score"), reason.alias("main_reason")
    )


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Rank the distinct scores. Their cardinality is bounded: they have three decimals and stay below a few hundred."""
    score_counts = scored.groupBy("anomaly_score").count()
    num_higher = F.sum("count").over(Window.orderBy(desc("anomaly_score"))) - col(
        "count"
    )
    return score_counts.select("anomaly_score", (num_higher + 1).alias("anomaly_rank"))
