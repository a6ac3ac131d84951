"""Predefined corpus jobs. Each takes a Spark session and a directory with ``documents``, ``labels`` and ``pages``.

Jobs report on every input row. Large outputs, such as token ids, are reported as digests so runs can be compared.
A ``.sql`` file named after a job defines its expected result in plain DuckDB SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tieout.functions.columns import holds
from tieout.llm.bpe import encode
from tieout.llm.documents import text_or_empty
from tieout.llm.exact_dedup import find_exact_duplicates
from tieout.llm.language_model import score_texts, train_language_model
from tieout.llm.near_dedup import find_near_duplicates
from tieout.llm.packing import pack, tokenize_and_chunk
from tieout.llm.secret_scan import GENERIC_KINDS, find_secrets
from tieout.llm.sharding import assign_shards
from tieout.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tieout.llm.url_filter import UrlRule, classify_urls
from tieout.sources.tables import read_table

URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
REPORT_SIMILARITY = 0.85

SHARDS = 40
RECORD_HEADER_BYTES = 16

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring the length of whitespace runs."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule or terms."""
    classified_pages = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_pages.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "term_weight",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for the generic kinds."""

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*names))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    generic_names = [kind.name for kind in GENERIC_KINDS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in generic_names
        ),
        sha2(format_spans(filter_by_kind(*generic_names)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained with 10% of documents held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=10)
    model = train_language_model(docs.where(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode(
        docs, _tokenizer_file(tokenizer_dir, WORD_TOKENIZER), decoded_column="decoded"
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, and report its record size and checksum.

    The balancing policy (``law``) is ``rows``: shard row counts differ by at most one. Assignment depends on load, so
    a document's shard after adding shards can't be derived from its id, and ``grown_shard`` is null.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty("text")).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(records, SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = build_document_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    digests = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack(digests, SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its connected component, linking texts that share 85% of 5-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), REPORT_SIMILARITY
    ).drop("row_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic. A quarter of the labels are held out for model evaluation."""
    scored_docs = score_toxicity(
        read_table(spark, data_dir, "documents"),
        train_toxicity_model_from_labels(spark, data_dir),
    )
    return scored_docs.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_model_from_labels(
    spark: SparkSession, data_dir: str
) -> ToxicityModel:
    """Train a toxicity classifier on the labels in ``data_dir``, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").where(~_label_is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def build_document_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks of byte-level token ids that fit in a training sequence."""
    return tokenize_and_chunk(
        docs, _tokenizer_file(tokenizer_dir, BYTE_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )


def _label_is_held_out() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by a checksum of the id, so folds are stable as the corpus grows. Null ids match no fold."""
    return holds(crc32(col("doc_id").cast("string")) % of == fold)


def _tokenizer_file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
