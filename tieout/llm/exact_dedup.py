"""Exact deduplication by content hash with byte-for-byte verification, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    md5,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from tieout.frames import with_row_id
from tieout.llm.documents import (
    filter_kept_documents,
    row_key,
    dedup_sort_key,
    text_or_empty,
)
from tieout.operators.sieve import build_bloom_filter, with_bloom_filter_flag
from tieout.operators.skew import lookup_join
from tieout.sources.staging import materialize

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def collapse_spaces(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest. Collisions are harmless because matches are verified against the text."""
    return unhex(md5(content))


def find_exact_duplicates(
    docs_df: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = collapse_spaces,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Group documents by normalised text and return a deduplication decision for each input row.

    The output columns are ``doc_id``, ``keep_id`` (the group's smallest ID), ``group_size``, ``kept``, ``text_sha256``
    (of the normalised text) and ``row_key``. Exactly one row per group is kept, even if it has identical copies.
    Null and empty texts belong to the same group.

    The first scan shuffles only hashes. The second materialises the texts with duplicate hashes, and only those are
    shuffled and compared. Large groups are partially aggregated map-side and salted for the comparison join.
    """
    hashed_df = docs_df.select(
        row_key(id_column, text_column).alias("row_key"),
        normalise(text_or_empty(text_column)).alias("content"),
    ).withColumn("hash", content_hash(col("content")))
    duplicate_hashes_df = hashed_df.groupBy("hash").count().where("count > 1")
    flagged_df = with_bloom_filter_flag(
        hashed_df,
        col("hash"),
        build_bloom_filter(duplicate_hashes_df, col("hash")),
        "suspect",
    )
    digests_df = flagged_df.withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": when(col("suspect"), col("content")),
        }
    )
    digests_df = materialize(with_row_id(digests_df, "row"))

    candidates_df = digests_df.where("suspect")
    sort_key = dedup_sort_key(col("row_key"), col("row"))
    groups_df = candidates_df.groupBy(
        "hash", col("content").alias("group_content")
    ).agg(F.min(sort_key).alias("keeper"), count("*").alias("group_size"))
    verified_df = lookup_join(
        candidates_df, materialize(groups_df), ["hash"], "inner"
    ).where("content = group_content")
    unique_df = digests_df.where("NOT suspect").withColumns(
        {"keeper": sort_key, "group_size": lit(1).cast("long")}
    )
    return verified_df.unionByName(unique_df, allowMissingColumns=True).select(
        col("row_key.id").alias("doc_id"),
        col("keeper.id").alias("keep_id"),
        "group_size",
        (col("row") == col("keeper.row")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, unchanged. Ties on both ID and text are broken arbitrarily."""
    decisions_df = find_exact_duplicates(
        docs_df, id_column=id_column, text_column=text_column
    )
    return filter_kept_documents(docs_df, decisions_df, id_column, text_column)
