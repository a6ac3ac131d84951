"""Candidate matches for open items, and other diagnostics for resolving reconciliation exceptions.

Each search expresses a fuzzy match as an equi-join on pre-aggregated rows to avoid a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    datediff,
    explode,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    sort_array,
    substr,
    substring,
    unix_date,
    when,
    xxhash64,
)

from tieout.frames import union_by_name
from tieout.functions.money import CENT, MONEY_TYPE
from tieout.functions.text import clean_key
from tieout.operators.books import JOIN_KEY, Books
from tieout.operators.graph import connected_components
from tieout.operators.ordering import OrderedGroups
from tieout.operators.preparation import POSTING_ID_PREFIX, STATEMENT_ID_PREFIX
from tieout.operators.skew import count_rows_per_key, lookup_join
from tieout.sources.staging import materialize


def find_unmatched_references(books: Books) -> DataFrame:
    """Return non-null references found on only one side, with their ``bank_rows`` and ``ledger_rows`` counts."""
    counts_df = count_rows_per_key([JOIN_KEY], books.statement, books.ledger).toDF(
        JOIN_KEY, "bank_rows", "ledger_rows"
    )
    return counts_df.where(
        isnotnull(JOIN_KEY) & (least("bank_rows", "ledger_rows") == 0)
    )


def find_reference_spelling_variants(books: Books) -> DataFrame:
    """Find open references that differ only in case, padding or punctuation, with each side's distinct spellings."""
    references_df = find_unmatched_references(books).where(
        col(JOIN_KEY).rlike("[A-Za-z0-9]")
    )
    sides = ("bank", "ledger")
    variants_df = references_df.groupBy(clean_key(JOIN_KEY).alias("clean_key")).agg(
        *[F.sum(f"{side}_rows").alias(f"{side}_rows") for side in sides],
        *[
            sort_array(
                collect_list(when(col(f"{side}_rows") > 0, col(JOIN_KEY)))
            ).alias(f"{side}_spellings")
            for side in sides
        ],
    )
    return variants_df.where("bank_rows > 0 AND ledger_rows > 0")


def mistyped_references(books: Books) -> DataFrame:
    """Return all pairs of open bank and ledger references with an edit distance of exactly 1.

    Two strings differ by one substitution if deleting the same position from both makes them equal, and by one
    insertion if deleting a character from the longer gives the shorter. References are joined on hashes of these
    deletion variants. The only false positives are hash collisions, which a final Levenshtein check removes.
    """
    references_df = materialize(find_unmatched_references(books))
    bank_signatures_df = _build_variant_signatures(
        references_df, "bank", whole="insert", shortened="delete"
    )
    ledger_signatures_df = _build_variant_signatures(
        references_df, "ledger", whole="delete", shortened="insert"
    )
    # Spark's size estimates ignore the rows added by explode, so force a sort-merge join to prevent a broadcast.
    candidates_df = bank_signatures_df.hint("merge").join(
        ledger_signatures_df, "signature"
    )
    length_diff = length("ledger_reference") - length("bank_reference")
    edit_kind = (
        when(length_diff > 0, "insert")
        .when(length_diff < 0, "delete")
        .otherwise("replace")
    )
    return candidates_df.where(
        levenshtein("bank_reference", "ledger_reference", 1) == 1
    ).select(
        "bank_reference",
        "ledger_reference",
        edit_kind.alias("edit_kind"),
        "bank_rows",
        "ledger_rows",
    )


def _build_variant_signatures(
    references_df: DataFrame, side: str, whole: str, shortened: str
) -> DataFrame:
    """Hash one side's references and their deletion variants, each tagged with the kind of edit it can detect."""
    reference = col(JOIN_KEY)
    position = col("place")
    deletion_variant = overlay(reference, lit(""), position, 1)
    # Deleting any character in a run of repeated characters gives the same variant, so use only the first.
    is_run_start = (position == 1) | (
        substring(reference, position, 1) != substring(reference, position - 1, 1)
    )
    # Position 0 represents the unmodified reference.
    signatures = array(
        when(position > 0, xxhash64(lit("replace"), position, deletion_variant)),
        when(position == 0, xxhash64(lit(whole), reference)).when(
            is_run_start, xxhash64(lit(shortened), deletion_variant)
        ),
    )
    return (
        references_df.where(col(f"{side}_rows") > 0)
        .withColumn("place", explode(sequence(lit(0), length(reference))))
        .select(
            reference.alias(f"{side}_reference"),
            f"{side}_rows",
            explode(signatures).alias("signature"),
        )
        .where(isnotnull("signature"))
    )


def find_nearest_postings(
    books: Books, tolerance_cents: int = 1, max_days_late: int = 3
) -> DataFrame:
    """For each open statement line, find open postings in the same currency within the amount and date tolerances.

    Lines without a candidate are omitted. The result has the number of ``candidates`` and the best candidate's id,
    ``amount_gap`` and ``days_late``. Candidates are ranked by smallest gap, then earliest date, then smallest id.

    Postings are aggregated by match key (currency, absolute amount and day) and replicated to every amount within the
    tolerance. A date range window per currency and amount then computes the result once for all lines sharing a key.
    """
    output_cols = ["transaction_id", JOIN_KEY, "transaction_date", "amount"]
    match_keys = ["currency", "magnitude", "day"]
    open_books = books.open()
    lines_df = open_books.statement.selectExpr(
        *output_cols, "currency", "abs(amount) AS magnitude", "transaction_date AS day"
    )
    lines_df = materialize(lines_df.dropna(subset=match_keys))
    grouped_postings = (
        open_books.items()[1].dropna(subset=match_keys).groupBy(*match_keys)
    )
    amount_offsets = lit(
        [cents * CENT for cents in range(-tolerance_cents, tolerance_cents + 1)]
    ).cast(f"array<{MONEY_TYPE}>")
    candidates_df = (
        grouped_postings.agg(count("*").alias("postings"), F.min("id").alias("id"))
        .withColumn("shift", explode(amount_offsets))
        .withColumn("magnitude", col("magnitude") + col("shift"))
        .selectExpr(
            *match_keys,
            "postings",
            "struct(abs(shift) AS gap, day, id IS NULL AS unnamed, id) AS offer",
        )
    )
    date_window = (
        Window.partitionBy("currency", "magnitude")
        .orderBy(unix_date("day"))
        .rangeBetween(0, max_days_late)
    )
    best_matches_df = (
        union_by_name([candidates_df, lines_df.select(*match_keys).distinct()])
        .withColumns(
            {
                "candidates": F.sum("postings").over(date_window),
                "best": F.min("offer").over(date_window),
            }
        )
        .where("offer IS NULL AND candidates > 0")
    )
    return lookup_join(lines_df, best_matches_df, match_keys, "inner").selectExpr(
        *output_cols,
        "candidates",
        "best.id AS gl_transaction_id",
        "CAST(best.gap AS decimal(20,2)) AS amount_gap",
        "datediff(best.day, day) AS days_late",
    )


def cluster_linked_references(books: Books) -> DataFrame:
    """Cluster references linked by misfiled postings into cases that must be corrected together.

    An automatic posting shares its id suffix with its statement line. If the two have different references, those are
    linked. Each linked reference gets a ``case_id`` (the smallest reference in its cluster) and a ``case_size``.
    """

    def extract_id_suffix(items_df: DataFrame, prefix: str, is_line: bool) -> DataFrame:
        is_valid = (
            col("id").startswith(prefix) & (col("id") != prefix) & (col(JOIN_KEY) != "")
        )
        id_suffix = substr(col("id"), lit(len(prefix) + 1))
        return items_df.where(is_valid).select(
            id_suffix.alias("number"), JOIN_KEY, lit(is_line).alias("is_line")
        )

    references_df = union_by_name(
        map(
            extract_id_suffix,
            books.items(),
            (STATEMENT_ID_PREFIX, POSTING_ID_PREFIX),
            (True, False),
        )
    )
    # When an id suffix is on both sides, all its references are connected, so linking each to the smallest is enough.
    has_conflict = (
        bool_or("is_line") & ~bool_and("is_line") & (F.min(JOIN_KEY) != F.max(JOIN_KEY))
    )
    conflicts_df = (
        references_df.groupBy("number")
        .agg(F.min(JOIN_KEY).alias("smallest"), has_conflict.alias("tangled"))
        .where("tangled")
    )
    edges_df = lookup_join(
        references_df, materialize(conflicts_df), ["number"], "inner"
    ).select(JOIN_KEY, "smallest")
    cases_df = connected_components(edges_df).toDF(JOIN_KEY, "case_id")
    return lookup_join(
        cases_df,
        cases_df.groupBy("case_id").agg(count("*").alias("case_size")),
        ["case_id"],
    )


def find_duplicate_payments(statement_df: DataFrame, within_days: int = 3) -> DataFrame:
    """Find debits repeating a prior debit's description, amount and currency under another id in ``within_days``."""
    payment_cols = ["description", "amount", "currency"]
    order_cols = ["transaction_date", "transaction_id"]
    debits_df = (
        statement_df.where(col("transaction_type") == "DEBIT")
        .select(*reversed(order_cols), *payment_cols)
        .dropna()
    )
    lagged_df = (
        OrderedGroups(
            debits_df.distinct(), payment_cols, order_cols, keys_like=debits_df
        )
        .previous("previous", order_cols)
        .rows
    )
    days_apart = datediff("transaction_date", "previous.transaction_date")
    duplicates_df = lagged_df.where(
        (col("previous.transaction_id") != col("transaction_id"))
        & (days_apart <= within_days)
    )
    return duplicates_df.select(
        *debits_df.columns,
        col("previous.transaction_id").alias("previous_id"),
        days_apart.alias("days_apart"),
    )
