"""Build packed training sequences from raw documents.

The pipeline filters toxic documents, removes exact and near duplicates, redacts secrets, then tokenises and packs the
text. Each stage is materialised as Parquet in the shared directory and read back by the next, so losing an executor
recomputes at most part of one stage. Every stage except the last preserves its input columns.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tieout import build_session
from tieout.llm.exact_dedup import drop_exact_duplicates
from tieout.llm.jobs import (
    SEQUENCE_TOKENS,
    build_document_chunks,
    train_toxicity_model_from_labels,
)
from tieout.llm.near_dedup import drop_near_duplicates
from tieout.llm.packing import assemble_sequences, pack
from tieout.llm.secret_scan import redact_secrets
from tieout.llm.toxicity import drop_toxic
from tieout.sources.staging import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return drop_toxic(docs, train_toxicity_model_from_labels(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text with whitespace runs collapsed, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle overlap). Texts with no words are kept."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` for redacted documents. No rows are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum, and its position in a training sequence."""
    packed = pack(build_document_chunks(docs), SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as padded training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session(), args.data_dir), SEQUENCE_TOKENS
    ).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
