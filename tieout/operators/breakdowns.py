"""Break down reconciliation differences by day, account, month, age and reference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    nullif,
    trunc,
    when,
)

from tieout.frames import union_by_name, with_row_id
from tieout.functions.columns import unpivot, total
from tieout.functions.dates import format_month
from tieout.functions.money import CENT, MONEY_TOTAL_TYPE, sum_money
from tieout.operators.books import JOIN_KEY, STANDARD_COMPARISONS, Books
from tieout.operators.comparisons import Comparison
from tieout.operators.preparation import build_ledger_versions, with_net_amount
from tieout.operators.reconciliation import (
    MATCHED,
    Reconciliation,
    flag_unmatched,
    pairing_status,
    verdict,
)
from tieout.operators.skew import lookup_join
from tieout.sources.schemas import LEDGER, STATEMENT

# Inclusive upper bound of each aging bucket, in days.
AGING_BUCKETS = {"future": -1, "0-30": 30, "31-60": 60, "61-90": 90}


def daily_summary(books: Books) -> DataFrame:
    """Summarize the reconciliation by ``business_date``. Matching ignores dates; pairs use the statement date."""
    dated_books = Books(
        books.statement.withColumn("business_date", col("transaction_date")),
        books.ledger.withColumn("business_date", col("posting_date")),
    )
    return dated_books.reconcile().summary(by=["business_date"])


def account_summary(books: Books) -> DataFrame:
    """Summarize unmatched postings, matches, discrepancies and max amount difference by ledger account and currency."""
    group_cols = ["account_code", "currency"]
    ledger = with_net_amount(books.ledger)
    swapped_comparisons = [
        replace(c, left=c.right or c.left, right=c.left) for c in STANDARD_COMPARISONS
    ]
    reconciliation = Reconciliation(
        ledger,
        books.statement,
        JOIN_KEY,
        swapped_comparisons,
        prefixes=("gl_", "bank_"),
    )
    pair_counts = reconciliation.count_flagged(
        {"discrepancies": reconciliation.comparisons}, by=group_cols
    )

    # A posting's largest difference is always against the min or max statement amount for its reference.
    amount_bounds = books.statement.groupBy(JOIN_KEY).agg(
        F.min(F.abs("amount")).alias("least"),
        F.max(F.abs("amount")).alias("most"),
        lit(True).alias("paired"),
    )
    postings = lookup_join(
        ledger.select(JOIN_KEY, *group_cols, "net_amount"), amount_bounds, [JOIN_KEY]
    ).select(
        *group_cols,
        "net_amount",
        isnull("paired").alias("unpaired"),
        expr("greatest(abs(net_amount) - least, most - abs(net_amount))").alias("gap"),
    )
    return (
        union_by_name([postings, pair_counts])
        .groupBy(*group_cols)
        .agg(
            count("unpaired").alias("ledger_rows"),
            count_if("unpaired").alias("unpaired_rows"),
            sum_money(when(col("unpaired"), col("net_amount"))).alias("unpaired_net"),
            total("matched_records").alias("matched_records"),
            total("discrepancies").alias("discrepancies"),
            F.max("gap").alias("largest_gap"),
        )
    )


def null_breakdown(
    reconciliation: Reconciliation, comparisons: Sequence[Comparison]
) -> DataFrame:
    """For each comparison, count the pairs that agree, differ, or are null on one or both sides.

    Nulls are not flagged by default, which hides values present in only one source. This reports how many are hidden.
    """
    null_flags = {
        f"_null_{index}": isnull(comparison.left)
        for index, comparison in enumerate(comparisons)
    }
    with_flags = Reconciliation(
        reconciliation.source1.withColumns(null_flags),
        reconciliation.source2,
        reconciliation.keys,
    )
    checks = {}
    for index, comparison in enumerate(comparisons):
        checks[f"plain_{index}"] = with_flags.bind(
            [replace(comparison, null_safe=False)]
        )
        checks[f"strict_{index}"] = with_flags.bind(
            [replace(comparison, null_safe=True)]
        )

    def build_metrics(index: int, comparison: Comparison) -> dict:
        pair_count = col("matched_records")
        mismatches, null_safe_mismatches, left_is_null = (
            col(f"{name}_{index}") for name in ("plain", "strict", "_null")
        )
        return {
            "comparison_name": comparison.name or comparison.left,
            "agreeing": total(when(~left_is_null, pair_count - null_safe_mismatches)),
            "differing": total(mismatches),
            "source1_null_only": total(when(left_is_null, null_safe_mismatches)),
            "source2_null_only": total(
                when(~left_is_null, null_safe_mismatches - mismatches)
            ),
            "both_null": total(when(left_is_null, pair_count - null_safe_mismatches)),
            "null_safe_discrepancies": total(null_safe_mismatches),
        }

    counts = with_flags.count_flagged(checks, by=list(null_flags))
    return counts.agg(
        unpivot(
            build_metrics(index, comparison)
            for index, comparison in enumerate(comparisons)
        )
    )


def control_totals(books: Books) -> DataFrame:
    """Reconcile statement and ledger totals by month and currency, adjusting for each side's open items.

    The residual, ``unexplained``, comes from matched rows that differ in amount, month or currency.
    """
    bank_lines, postings = books.items()
    sides = {
        "bank": flag_unmatched(bank_lines, postings, [JOIN_KEY]),
        "ledger": flag_unmatched(postings, bank_lines, [JOIN_KEY]),
    }
    amounts = union_by_name(
        items.select(
            "day",
            "currency",
            col("magnitude").alias(f"{side}_total"),
            when(col("is_open"), col("magnitude")).alias(f"{side}_open"),
            when(
                ~col("is_open"), col("magnitude") * (1 if side == "bank" else -1)
            ).alias("unexplained"),
        )
        for side, items in sides.items()
    )
    sum_cols = ("bank_total", "bank_open", "ledger_total", "ledger_open", "unexplained")
    monthly = amounts.groupBy(trunc("day", "month").alias("business_month"), "currency")
    monthly = monthly.agg(*[sum_money(name).alias(name) for name in sum_cols])
    cumulative_window = Window.partitionBy("currency").orderBy(
        asc_nulls_last("business_month")
    )
    totals = monthly.withColumn(
        "unexplained_to_date", F.sum("unexplained").over(cumulative_window)
    )
    return totals.withColumn("business_month", format_month("business_month"))


def age_open_items(books: Books, closing_date: date) -> DataFrame:
    """Summarize each side's open items by currency and aging bucket as of the closing date."""
    age = datediff(lit(closing_date), "day")
    bucket_cases = [
        when(age <= max_age, label) for label, max_age in AGING_BUCKETS.items()
    ]
    bucket = coalesce(
        when(age.isNull(), "undated"),
        *bucket_cases,
        lit(f"over_{max(AGING_BUCKETS.values())}"),
    )
    sides = zip((STATEMENT, LEDGER), books.open().items())
    open_items = union_by_name(
        df.withColumn("dataset", lit(name)) for name, df in sides
    )
    return open_items.groupBy("dataset", "currency", bucket.alias("age_band")).agg(
        count("*").alias("open_items"),
        sum_money("magnitude").alias("open_total"),
        F.min("day").alias("oldest_date"),
    )


def reconcile_reference_totals(books: Books) -> DataFrame:
    """Compare totals per reference instead of individual rows, to handle split postings and batched deposits."""
    items = union_by_name(
        df.withColumn("is_bank", lit(is_bank))
        for df, is_bank in zip(books.items(), (True, False))
    )
    is_bank = col("is_bank")
    bank_rows = count_if(is_bank)
    ledger_rows = count_if(~is_bank)
    bank_total, ledger_total = (
        F.sum(when(condition, col("magnitude"))) for condition in (is_bank, ~is_bank)
    )
    abs_diff = F.abs(bank_total - ledger_total)
    balance_status = (
        when(abs_diff.isNull(), "unknown")
        .when(abs_diff > CENT, "out_of_balance")
        .otherwise("balanced")
    )
    return (
        items.where(isnotnull(JOIN_KEY))
        .groupBy(JOIN_KEY)
        .agg(
            bank_rows.alias("bank_rows"),
            ledger_rows.alias("ledger_rows"),
            bank_total.cast(MONEY_TOTAL_TYPE).alias("bank_total"),
            ledger_total.cast(MONEY_TOTAL_TYPE).alias("ledger_total"),
            coalesce(
                nullif(pairing_status(bank_rows > 0, ledger_rows > 0), lit(MATCHED)),
                balance_status,
            ).alias("status"),
        )
    )


def posting_lag_distribution(books: Books) -> DataFrame:
    """Count statement lines by channel and posting lag in days.

    A line with several postings uses the nearest one, or the later one on a tie. This bidirectional as-of match runs on
    rows pre-aggregated by reference and day, so even a hot key's window partition is bounded by its date range.
    """
    bank_lines = books.statement.select(
        JOIN_KEY,
        col("transaction_date").alias("day"),
        "channel",
        lit(True).alias("is_line"),
    )
    postings = books.ledger.select(
        JOIN_KEY, col("posting_date").alias("day"), lit(False).alias("is_line")
    )
    daily_counts = (
        union_by_name([bank_lines, postings])
        .dropna(subset=[JOIN_KEY, "day"])
        .groupBy(JOIN_KEY, "day", "channel", "is_line")
        .count()
    )

    def get_posting_lag(order: Column) -> Column:
        posting_date = last(when(~col("is_line"), col("day")), ignorenulls=True)
        return datediff(
            posting_date.over(Window.partitionBy(JOIN_KEY).orderBy(order)), "day"
        )

    with_lags = daily_counts.withColumns(
        {"early": get_posting_lag(asc("day")), "late": get_posting_lag(desc("day"))}
    )
    lag = expr("if(late IS NULL OR -early < late, early, late)").alias("lag_days")
    counts = (
        with_lags.where("is_line")
        .groupBy("channel", lag)
        .agg(F.sum("count").alias("bank_rows"))
    )
    channel_window = Window.partitionBy("channel")
    share = F.sum("bank_rows").over(channel_window.orderBy("lag_days")) / F.sum(
        "bank_rows"
    ).over(channel_window)
    return counts.where(isnotnull("lag_days")).withColumn("cumulative_share", share)


def count_status_transitions(books: Books, entries: DataFrame) -> DataFrame:
    """Count statement lines by their status before and after the manual entries are applied.

    A single join covers both ledger versions: each version's comparisons apply only to that version's postings.
    """
    postings = with_net_amount(build_ledger_versions(books.ledger, entries))
    # Comparing a constant False with a posting's version flag selects exactly the pairs in that version.
    bank_lines = with_row_id(books.statement, "line_no").withColumn(
        "unmarked", lit(False)
    )
    reconciliation = Reconciliation(
        bank_lines, postings, JOIN_KEY, STANDARD_COMPARISONS
    )
    checks = {}
    for version in ("before", "after"):
        in_version = col(f"gl_{version}")
        checks[f"pairs_{version}"] = reconciliation.bind(
            [Comparison("unmarked", version)]
        )
        checks[f"flagged_{version}"] = [
            replace(comparison, right=when(in_version, comparison.right))
            for comparison in reconciliation.comparisons
        ]
    counts_per_line = reconciliation.count_flagged(checks, by=["line_no"], how="left")
    statuses = [
        verdict(f"pairs_{name}", f"flagged_{name}").alias(f"status_{name}")
        for name in ("before", "after")
    ]
    return counts_per_line.groupBy(*statuses).agg(count("*").alias("bank_rows"))
