"""Small synthetic corpora and helpers for the LLM tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import read_table_rows
from tieout.frames import create_local_frame

Rows = list[tuple[int | None, str | None]]

LONG_TEXT = " ".join(f"w{i * i % 9973}" for i in range(250_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One\x0btwo\x1cthree\xa0four",
    "ÄÖ äö İ 😀 中文 \0",
    "x" * 70_000,
    LONG_TEXT,
]

# Includes duplicate rows, an id with two different texts, and null ids.
EDGE_CASE_ROWS: Rows = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (1003, "one"),
    (1001, ""),
    (1003, "other"),
    (None, "one"),
    (None, None),
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = """
    row row_key hash content kept node group key count rows place length score label ids shard slot arc bin size
    document secrets host rule verdict _lane _sieve_word
""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns whose names collide or need quoting."""
    df = create_local_frame(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.withColumns(
        {
            **dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")),
            "a.b": create_map(lit(1), lit(2)),
        }
    )


def load_document_rows(data_dir: str) -> Rows:
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]


def split_words(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"t{int(vocab_size ** rng.random())}" for _ in range(num_words)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
