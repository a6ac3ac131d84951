"""Document keys and deduplication filtering that shuffles text only for removal candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tieout.functions.columns import column
from tieout.operators.sieve import build_bloom_filter, with_bloom_filter_flag
from tieout.sources.staging import materialize


def text_or_empty(text_column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column(text_column), lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key from the ID and text hash to identify documents even with null or duplicate IDs."""
    return struct(
        column(id_column).alias("id"), xxhash64(column(text_column)).alias("text")
    )


def dedup_sort_key(key: Column, row_id: Column) -> Column:
    """Build the sort key that decides which duplicate to keep: ID (nulls last), then text hash, then row ID."""
    fields = {
        "no_id": key["id"].isNull(),
        "id": key["id"],
        "text": key["text"],
        "row": row_id,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def filter_kept_documents(
    docs_df: DataFrame, decisions_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the kept documents with all their columns. ``decisions_df`` needs ``row_key`` and ``kept`` per row."""
    decisions_df = materialize(decisions_df.select("row_key", "kept"))
    keyed_df = docs_df.select(
        row_key(id_column, text_column).alias("row_key"), struct("*").alias("document")
    )
    flagged_df = with_bloom_filter_flag(
        keyed_df,
        col("row_key"),
        build_bloom_filter(decisions_df.where("NOT kept"), col("row_key")),
        "in_doubt",
    )
    candidates_df = flagged_df.where("in_doubt").dropDuplicates(["row_key"])
    kept_candidates_df = candidates_df.join(
        decisions_df.where("kept"), "row_key", "left_semi"
    )
    return (
        flagged_df.where("NOT in_doubt")
        .unionByName(kept_candidates_df)
        .select("document.*")
    )
