"""Classify discrepancies by likely root cause so they can be routed to the right owner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lower,
    regexp_replace,
    when,
)

from tieout.operators.books import Books

# Differences up to this amount are assumed to be a fee deducted by one side.
SMALL_DIFFERENCE_THRESHOLD = 10


def explain_discrepancies(books: Books) -> DataFrame:
    """Return one row per discrepant pair and failed ``comparison``, with the first applicable ``cause``."""
    causes = {
        "amount": _classify_amount_mismatch(
            F.abs("bank_amount"), F.abs("gl_net_amount")
        ),
        "currency": _classify_text_mismatch(col("bank_currency"), col("gl_currency")),
        "description": _classify_text_mismatch(
            col("bank_description"), col("gl_description")
        ),
        "date": expr(
            "if(gl_posting_date > bank_transaction_date, 'posted_later', 'posted_earlier')"
        ),
    }
    failures = (
        books.reconcile()
        .discrepancies()
        .withColumn("comparison", explode("failed_comparisons"))
    )
    cause = coalesce(
        *[when(col("comparison") == name, cause) for name, cause in causes.items()]
    )
    return failures.withColumn("cause", cause)


def _classify_amount_mismatch(bank_amount: Column, ledger_amount: Column) -> Column:
    smaller = least(bank_amount, ledger_amount)
    larger = greatest(bank_amount, ledger_amount)
    return (
        when(smaller == 0, "zero_on_one_side")
        .when(
            (larger == 10 * smaller)
            | (larger == 100 * smaller)
            | (larger == 1000 * smaller),
            "shifted_point",
        )
        .when(larger - smaller <= SMALL_DIFFERENCE_THRESHOLD, "small_gap")
        .otherwise("other_value")
    )


def _classify_text_mismatch(left: Column, right: Column) -> Column:
    left, right = (
        lower(regexp_replace(text, "[ \t\r\n]+", "")) for text in (left, right)
    )
    is_truncated = left.startswith(right) | right.startswith(left)
    return (
        when(left == right, "case_or_spacing")
        .when(is_truncated, "cut_off")
        .otherwise("other_value")
    )
