"""Split payment matching: statement lines booked as multiple postings, none of which has the reference.

The parts of a payment share its currency, direction and payee, and are posted within a few days of it. Spark groups
the open items by these blocking keys, then runs an exact subset-sum search on each block for sets of postings, of any
size, that sum to its statement lines.
"""

from __future__ import annotations

from functools import partial
from itertools import product

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    md5,
    struct,
    substring_index,
    to_json,
    unix_date,
    upper,
    when,
)

from tieout.frames import union_by_name
from tieout.functions.money import CENT, net_amount
from tieout.functions.text import clean_key, payee, normalise_text
from tieout.operators import subset_sums
from tieout.operators.books import JOIN_KEY, Books
from tieout.sources.staging import materialize

# Pickle the solver by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(subset_sums)

# Placeholders entered for a missing reference, after normalising case and removing punctuation.
PLACEHOLDER_REFERENCES = ("", "NA", "NONE", "NULL", "UNKNOWN")

_BLOCKING_KEYS = ["currency", "is_debit", "block_text", "period"]


def find_split_payments(books: Books, max_days_late: int = 3) -> DataFrame:
    """Match open statement lines to two or more open postings that sum to them exactly, returning one row per part.

    All parts are posted 0 to ``max_days_late`` days after the line. Lines are first ``matched_on`` the full
    description. Remaining lines are then matched to postings that name their payee, or whose description is the
    line's description truncated somewhere after the first word. Redelivered rows are deduplicated, and no line or
    posting is matched twice: if a set of postings is already assigned, the line gets another set if one exists. The
    parts of one line share a ``split_id``.
    """
    open_books = books.open()
    items_df = materialize(
        union_by_name(
            [
                _prepare_statement_lines(open_books.statement),
                _prepare_postings(open_books.ledger),
            ]
        ).distinct()
    )
    # Descriptions that match by payee share their first word, so blocking on it loses no matches.
    blocking_exprs = {
        "description": col("text"),
        "payee": substring_index("text", " ", 1),
    }
    match_dfs = []
    for matched_on, parity in product(blocking_exprs, (0, 1)):
        matched_ids_df = (
            union_by_name(match_dfs).select(
                explode(array("line", "posting")).alias("row")
            )
            if match_dfs
            else None
        )
        unmatched_df = (
            items_df
            if matched_ids_df is None
            else items_df.join(matched_ids_df, "row", "left_anti")
        )
        matched_df = _search_alternate_periods(
            unmatched_df.withColumn("block_text", blocking_exprs[matched_on]),
            max_days_late,
            parity,
        )
        match_dfs.append(
            materialize(matched_df.withColumn("matched_on", lit(matched_on)))
        )
    lines_df, postings_df = (
        items_df.selectExpr(f"row AS {side}", f"{side}_fields")
        for side in ("line", "posting")
    )
    return (
        union_by_name(match_dfs)
        .join(lines_df, "line")
        .join(postings_df, "posting")
        .select(
            col("line").alias("split_id"),
            "line_fields.*",
            "parts",
            "matched_on",
            "posting_fields.gl_transaction_id",
            "posting_fields.posting_date",
            col("posting_fields.description").alias("posting_description"),
            F.abs(
                net_amount(
                    "posting_fields.debit_amount", "posting_fields.credit_amount"
                )
            ).alias("part_amount"),
        )
    )


def _search_alternate_periods(
    items_df: DataFrame, max_days_late: int, parity: int
) -> DataFrame:
    """Match the statement lines in either the even or the odd periods, depending on ``parity``.

    A line can match postings in the next period, so processing alternate periods keeps the blocks disjoint.
    """
    period = floor(col("day") / (max_days_late + 1)) + parity
    eligible_df = items_df.where(~col("is_line") | (period % 2 == 0)).withColumn(
        "period", floor(period / 2)
    )
    block_window = Window.partitionBy(*_BLOCKING_KEYS)
    has_candidates = (count_if("is_line").over(block_window) > 0) & (
        count_if(~col("is_line")).over(block_window) >= 2
    )
    blocks_df = (
        eligible_df.drop("line_fields", "posting_fields")
        .withColumn("has_chance", has_candidates)
        .where("has_chance")
    )
    match_block = partial(subset_sums.settle_block, max_days_late)
    return blocks_df.groupBy(*_BLOCKING_KEYS).applyInPandas(
        lambda pdf: match_block(pdf), "line string, posting string, parts long"
    )


def _prepare_statement_lines(statement_df: DataFrame) -> DataFrame:
    transaction_type = upper("transaction_type")
    is_debit = when(
        transaction_type.isin("DEBIT", "CREDIT"), transaction_type == "DEBIT"
    ).otherwise(col("amount") < 0)
    fields = struct(
        "transaction_id",
        JOIN_KEY,
        "transaction_date",
        "description",
        "currency",
        "amount",
    )
    return _items(
        statement_df,
        "line",
        fields,
        "transaction_id",
        "transaction_date",
        F.abs("amount"),
        is_debit,
    )


def _prepare_postings(ledger_df: DataFrame) -> DataFrame:
    unreferenced_df = ledger_df.where(
        coalesce(clean_key(JOIN_KEY), lit("")).isin(*PLACEHOLDER_REFERENCES)
    )
    fields = struct(*[name for name in ledger_df.columns if name != "received_at"])
    net = net_amount()
    return _items(
        unreferenced_df,
        "posting",
        fields,
        "gl_transaction_id",
        "posting_date",
        F.abs(net),
        net > 0,
    )


def _items(
    df: DataFrame,
    side: str,
    fields: Column,
    id_col: str,
    date_col: str,
    abs_amount: Column,
    is_debit: Column,
) -> DataFrame:
    """Project statement lines or postings to a common schema, identified by a hash of their fields in ``row``."""
    items_df = df.select(
        md5(to_json(fields)).alias("row"),
        fields.alias(f"{side}_fields"),
        lit(side == "line").alias("is_line"),
        col(id_col).alias("id"),
        unix_date(date_col).alias("day"),
        (abs_amount / CENT).cast("long").alias("cents"),
        "currency",
        is_debit.alias("is_debit"),
        normalise_text("description").alias("text"),
        payee("description").alias("wanted"),
    )
    return items_df.where(
        "cents > 0 AND text != '' AND day IS NOT NULL AND currency IS NOT NULL"
    )
