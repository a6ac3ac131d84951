"""Per-account checks: reported balances, posting reversals and the month-end reconciliation statement.

A statement line can have several versions, and the one with the highest ``record_no`` is current. References are scoped
to their account. The data can be heavily skewed by account, so no account is processed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tieout.frames import union_by_name
from tieout.functions.columns import holds
from tieout.functions.money import MONEY_TOTAL_TYPE, sum_money, net_amount
from tieout.operators.books import JOIN_KEY
from tieout.operators.ordering import OrderedGroups
from tieout.operators.reconciliation import unpaired
from tieout.operators.skew import lookup_join
from tieout.sources.staging import materialize

ACCOUNT = "account_no"
BANK, BOOKS = "bank", "books"


def get_latest_lines(statement: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest record for each account and ``line_no``."""
    latest_values = [max_by(name, "record_no").alias(name) for name in columns]
    return statement.groupBy(ACCOUNT, "line_no").agg(*latest_values)


def find_balance_breaks(statement: DataFrame) -> DataFrame:
    """Return lines whose reported balance differs from the previous reported balance plus the amounts since.

    Null amounts count as 0. ``missing_lines`` and ``blank_amounts`` between the two balances help diagnose the cause.
    An account's first balance has no baseline and is not checked. A single incorrect balance causes two breaks.
    """
    lines = materialize(
        get_latest_lines(statement, "transaction_date", "amount", "balance")
    )
    running_totals = (
        OrderedGroups(lines, [ACCOUNT], ["line_no"])
        .position("lines")
        .running_sum("moved", coalesce("amount", lit(0)))
        .running_sum("blanks", isnull("amount").cast("long"))
    )
    balance_lines = materialize(running_totals.rows.where(isnotnull("balance")))
    lag_columns = ["line_no", "balance", "lines", "moved", "blanks"]
    with_previous = (
        OrderedGroups(balance_lines, [ACCOUNT], ["line_no"])
        .previous("previous", lag_columns)
        .rows
    )
    expected = "previous.balance + (moved - previous.moved)"
    return with_previous.where(f"balance != {expected}").selectExpr(
        ACCOUNT,
        "line_no",
        "transaction_date",
        "balance",
        "previous.line_no AS previous_line_no",
        f"CAST({expected} AS {MONEY_TOTAL_TYPE}) AS expected_balance",
        f"CAST(balance - ({expected}) AS {MONEY_TOTAL_TYPE}) AS difference",
        "line_no - previous.line_no - (lines - previous.lines) AS missing_lines",
        "blanks - previous.blanks AS blank_amounts",
    )


def open_postings(statement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return deduplicated postings whose reference is null or matches no current statement line in their account."""
    references = materialize(get_latest_lines(statement, JOIN_KEY).drop("line_no"))
    return unpaired(ledger, references, [ACCOUNT, JOIN_KEY]).dropDuplicates(
        ["posting_no"]
    )


def pair_reversals(postings: DataFrame) -> DataFrame:
    """Pair debits and credits with the same account and absolute amount, in FIFO order by posting date.

    Postings with a null date, or a null or zero net amount, are never paired.
    """
    net = net_amount()
    eligible = postings.where((net != 0) & isnotnull("posting_date"))
    magnitude = F.abs(net).alias("magnitude")
    is_debit = (net > 0).alias("is_debit")
    candidates = eligible.select(
        ACCOUNT, "posting_no", "posting_date", magnitude, is_debit
    )
    ranked = OrderedGroups(
        candidates, [ACCOUNT, "magnitude", "is_debit"], ["posting_date", "posting_no"]
    ).position("turn")
    sides = {"debit": col("is_debit"), "credit": ~col("is_debit")}
    pairs = ranked.rows.groupBy(ACCOUNT, "magnitude", "turn").agg(
        *[
            F.max(when(is_side, col("posting_no"))).alias(f"{side}_posting_no")
            for side, is_side in sides.items()
        ],
        *[
            F.max(when(is_side, col("posting_date"))).alias(f"{side}_date")
            for side, is_side in sides.items()
        ],
    )
    days_apart = F.abs(datediff("credit_date", "debit_date")).alias("days_apart")
    output_columns = [
        ACCOUNT,
        "debit_posting_no",
        "credit_posting_no",
        "magnitude",
        "debit_date",
        "credit_date",
    ]
    return pairs.dropna(subset=["debit_date", "credit_date"]).select(
        *output_columns, days_apart
    )


def drop_reversals(postings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Remove postings that belong to a reversal pair."""
    paired = pairs.select(
        explode(array("debit_posting_no", "credit_posting_no")).alias("posting_no")
    )
    return postings.join(paired, "posting_no", "left_anti")


class ClosingStatements:
    """Compute each account's bank balance, book balance and outstanding items as of several closing dates.

    A closing includes the lines and postings dated on or before it. An item is outstanding if its reference is null or
    matches no included item on the other side. It stays outstanding from its own date until that of its earliest match,
    so one join covers all closing dates. Values follow the statement's sign convention: inflows are positive.
    """

    def __init__(
        self, statement: DataFrame, ledger: DataFrame, closing_dates: Sequence[date]
    ):
        self._closings = lit(sorted(set(closing_dates)))
        item_columns = [ACCOUNT, "side", "item_no", "day", "value", JOIN_KEY]
        lines = get_latest_lines(
            statement, "transaction_date", "amount", JOIN_KEY, "balance"
        )
        lines = lines.select(ACCOUNT, lit(BANK), *lines.columns[1:]).toDF(
            *item_columns, "balance"
        )
        postings = ledger.select(
            ACCOUNT, lit(BOOKS), "posting_no", "posting_date", -net_amount(), JOIN_KEY
        ).toDF(*item_columns)
        self._items = materialize(union_by_name([lines, postings.distinct()]))

    def outstanding(self) -> DataFrame:
        """Return one row per ``month_end`` and outstanding item. ``item_no`` is the line or posting number."""
        dated_items = self._items.where(isnotnull("day")).drop("balance")
        first_dates = [
            F.min(when(col("side") == side, col("day"))).alias(side)
            for side in (BANK, BOOKS)
        ]
        references = (
            dated_items.where(isnotnull(JOIN_KEY))
            .groupBy(ACCOUNT, JOIN_KEY)
            .agg(*first_dates)
        )
        cleared_on = when(col("side") == BANK, col(BOOKS)).otherwise(col(BANK))
        outstanding_dates = F.filter(
            self._closings,
            lambda cutoff: (col("day") <= cutoff) & ~holds(cleared_on <= cutoff),
        )
        joined = lookup_join(dated_items, references, [ACCOUNT, JOIN_KEY]).withColumn(
            "cleared_on", cleared_on
        )
        return joined.select(
            explode(outstanding_dates).alias("month_end"),
            *dated_items.columns,
            "cleared_on",
        )

    def statements(self, outstanding: DataFrame) -> DataFrame:
        """Return one row per account and ``month_end``. ``unexplained`` is the difference after outstanding items."""
        value = col("value")
        in_books = col("side") == BOOKS
        first_closing = get(
            F.filter(self._closings, lambda cutoff: col("day") <= cutoff), 0
        ).alias("month_end")
        movements = self._items.groupBy(ACCOUNT, first_closing).agg(
            F.max(when(isnotnull("balance"), struct("item_no", "balance"))).alias(
                "printed"
            ),
            F.sum(when(in_books, value)).alias("booked"),
        )
        date_spine = movements.select(
            ACCOUNT, explode(self._closings).alias("month_end")
        )
        facts = union_by_name(
            [movements.where(isnotnull("month_end")), date_spine, outstanding]
        )
        period_totals = facts.groupBy(ACCOUNT, "month_end").agg(
            F.max("printed").alias("printed"),
            F.sum("booked").alias("booked"),
            sum_money(when(in_books & (value > 0), value)).alias("deposits_in_transit"),
            sum_money(when(in_books & (value < 0), value)).alias(
                "outstanding_payments"
            ),
            sum_money(when(~in_books, value)).alias("unbooked_total"),
            count("side").alias("outstanding_items"),
        )
        cumulative_window = Window.partitionBy(ACCOUNT).orderBy("month_end")
        balances = period_totals.select(
            ACCOUNT,
            "month_end",
            F.max("printed").over(cumulative_window)["balance"].alias("bank_balance"),
            coalesce(F.sum("booked").over(cumulative_window), lit(0))
            .cast(MONEY_TOTAL_TYPE)
            .alias("book_balance"),
            *period_totals.columns[-4:],
        )
        unexplained = "bank_balance + deposits_in_transit + outstanding_payments - book_balance - unbooked_total"
        return balances.withColumn(
            "unexplained", expr(unexplained).cast(MONEY_TOTAL_TYPE)
        )
