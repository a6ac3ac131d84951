"""Train an n-gram language model on a full corpus and score texts with it.

The model uses interpolated absolute discounting over an additively smoothed unigram distribution. It is unpruned, so
it grows with the corpus and is never broadcast. Instead, it is stored as a directory with one Elias-Fano trie per
shard. Scoring shuffles each text block's distinct n-grams to their shards and interpolates the lookup results.

N-grams are sharded by their first word. To limit skew, frequent first words are salted with the second word.
Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended to each text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from tieout.frames import create_local_frame, union_by_name, with_row_id
from tieout.functions.columns import column, total
from tieout.llm.batches import change_mask, map_groups, run_starts, slice_text_batches
from tieout.llm.documents import text_or_empty
from tieout.llm.ngram_trie import CODE_VALUES, PAD, Trie, quantise
from tieout.llm.parcels import SCHEMA as PARCEL_SCHEMA
from tieout.llm.parcels import (
    Records,
    concat_records,
    compress_records,
    iter_record_batches,
    to_shuffle_blocks,
    map_destinations,
    route_shuffle_blocks,
    decompress_records,
)
from tieout.llm.words import chain, mix64, hash_words
from tieout.sources.staging import materialize, new_staging_path, shuffles_released

# Token keys. Frequent words are keyed by descending frequency rank, and all other words by their hash.
START, END, FIRST_WORD = 1, 2, 3
_HASHED_KEY_FLAG = np.uint64(1 << 63)

_SETTINGS_SCHEMA = "order int, discount double, prior double, tokens long, distinct long, shards long, numbered long, spread long"
_BLOCK_SCHEMA = "doc_ids array<long>, size long, planes array<binary>"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# A word is salted across shards if it starts more than this fraction of a shard's n-grams.
_SPREAD_SHARE = 1 / 16


@dataclass(frozen=True)
class SizeLimits:
    """Limits on task memory and shuffle disk usage. These do not affect scores.

    ``numbered_words`` caps how many words get a compact key from the broadcast vocabulary. The rest keep their hash.
    Blocks are scored in ``waves`` sequential passes, and each wave's shuffle files are released before the next starts.
    """

    block_bytes: int = 4 << 20
    shard_tokens: int = 700_000
    numbered_words: int = 1 << 21
    waves: int = 3


@dataclass(frozen=True)
class NgramModel:
    """A trained model in a directory accessible to all executors. ``tokens`` and ``distinct`` are the total and distinct
    training token counts. Keys below ``numbered`` are frequency ranks, and keys below ``spread`` are salted across shards.
    """

    folder: str
    order: int
    discount: float
    prior: float
    tokens: int
    distinct: int
    shards: int
    numbered: int
    spread: int

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> NgramModel:
        return cls(model_dir, *spark.read.parquet(f"{model_dir}/settings").first())

    def shard_of(self, ngrams: Records) -> np.ndarray:
        first, second = (keys.astype(np.uint64) for keys in ngrams[:2])
        return chain(mix64(first), second * (first < self.spread)) % self.shards


def train_language_model(
    docs: DataFrame,
    model_dir: str | None = None,
    *,
    order: int = 3,
    discount: float = 0.9,
    prior: float = 0.1,
    text_column: str = "text",
    sizes: SizeLimits = SizeLimits(),
) -> NgramModel:
    """Count all n-grams in the corpus and write the model to a new ``model_dir``, by default in shared staging.

    ``discount`` is subtracted from each n-gram count and redistributed to the lower order. ``prior`` is added to each
    word count, including that of a single unknown word. Null or empty text contributes only an end token. With an
    empty corpus, every token is the unknown word and has probability 1.
    """
    if order < 2 or not 0 < discount < 1 or prior <= 0:
        raise ValueError(
            "order must be at least 2, discount between 0 and 1, and prior positive"
        )
    spark = docs.sparkSession
    model_dir = model_dir or new_staging_path(spark, "language-model")
    texts = docs.select(text_or_empty(text_column).alias("text"))
    with shuffles_released(spark):
        num_tokens, vocab_size, frequent_words = _count_words(texts, sizes)
        frequent_words.write.parquet(f"{model_dir}/words")
        hashes, counts = _load_ranked_vocabulary(spark, model_dir)
        salted_key_limit = FIRST_WORD + int(
            np.count_nonzero(counts[FIRST_WORD:] > _SPREAD_SHARE * sizes.shard_tokens)
        )
        settings = (
            order,
            discount,
            prior,
            num_tokens,
            vocab_size,
            num_tokens // sizes.shard_tokens + 1,
            len(counts),
            salted_key_limit,
        )
        model = NgramModel(model_dir, *settings)

        ngram_counts = texts.mapInArrow(
            partial(_emit_ngram_counts, model, hashes, sizes), PARCEL_SCHEMA
        )
        shard_schema = "shard long, file string, keys array<long>, fan_outs array<long>"
        shards = map_destinations(
            ngram_counts,
            model.shards,
            partial(_build_shard, model, counts[:salted_key_limit]),
            shard_schema,
        )
        shards.write.parquet(f"{model_dir}/shards")
    hashes.destroy()
    create_local_frame(spark, [settings], _SETTINGS_SCHEMA).write.parquet(
        f"{model_dir}/settings"
    )
    return model


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sizes: SizeLimits = SizeLimits(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and log10 probability under
    the unigram model (``base_score``) and the full model (``score``). Null text is scored as a single end token.
    """
    spark = docs.sparkSession
    shards = spark.read.parquet(f"{model.folder}/shards")
    hashes, counts = _load_ranked_vocabulary(spark, model.folder)
    downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
    statistics = spark.sparkContext.broadcast(
        (downcast_counts, _compute_spread_backoffs(model, shards, counts))
    )
    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    blocks = with_row_id(
        texts.mapInArrow(partial(_encode_blocks, hashes, sizes), _BLOCK_SCHEMA), "block"
    )
    blocks = materialize(
        blocks.withColumn("wave", pmod(F.hash("block"), lit(sizes.waves))),
        partition_by=["wave"],
    )
    hashes.destroy()

    scores = []
    with shuffles_released(spark):
        for wave, num_blocks in blocks.groupBy("wave").count().collect():
            wave_blocks = blocks.where(col("wave") == wave).drop("wave")
            scores.append(
                materialize(
                    _score_wave(wave_blocks, num_blocks, model, shards, statistics)
                )
            )
    return (
        union_by_name(scores)
        if scores
        else create_local_frame(spark, [], _SCORE_SCHEMA)
    )


def _score_wave(
    blocks: DataFrame,
    homes: int,
    model: NgramModel,
    shards: DataFrame,
    statistics: Broadcast,
) -> DataFrame:
    """Look up the blocks' n-grams in the shards, then score each block with its responses in one of ``homes`` buckets."""
    blocks = blocks.withColumn("bin", pmod(xxhash64("block"), lit(homes)))
    requests = route_shuffle_blocks(
        blocks.mapInArrow(partial(_emit_lookup_requests, model), PARCEL_SCHEMA),
        model.shards,
    )
    shards_and_requests = union_by_name(
        [shards.select(col("shard").alias("bin"), "file"), requests]
    )
    responses = map_groups(
        shards_and_requests,
        ["bin"],
        partial(_serve_lookup_requests, model, homes),
        PARCEL_SCHEMA,
        [asc_nulls_last("file")],
    )
    blocks_and_responses = union_by_name(
        [blocks, route_shuffle_blocks(responses, homes)]
    )
    return map_groups(
        blocks_and_responses,
        ["bin"],
        partial(_score_blocks, model, statistics),
        _SCORE_SCHEMA,
    )


def _count_words(texts: DataFrame, sizes: SizeLimits) -> tuple[int, int, DataFrame]:
    """Return the total and distinct token counts, and the ``hash`` and ``count`` of the tokens to be keyed by rank."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 8 * sizes.block_bytes):
            word_hashes = np.concatenate(
                [
                    hash_words(chunk["text"])[0] | _HASHED_KEY_FLAG
                    for chunk in slice_text_batches([batch])
                ]
            )
            word_hashes.sort()
            starts = run_starts(word_hashes)
            hashes = word_hashes[starts].view(np.int64)
            counts = np.diff(starts, append=len(word_hashes))
            yield pa.record_batch(
                {"hash": np.append(hashes, END), "count": np.append(counts, len(batch))}
            )

    partial_counts = texts.mapInArrow(count_partition, "hash long, count long")
    word_counts = materialize(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    # N tokens have fewer than sqrt(2N) distinct counts, so a single-partition window is safe.
    histogram = word_counts.groupBy("count").agg(count("*").alias("words"))
    histogram = histogram.withColumn(
        "ranked", F.sum("words").over(Window.orderBy(desc("count")))
    )
    count_cutoff = coalesce(
        F.max(when(col("ranked") > sizes.numbered_words, col("count"))), lit(0)
    )
    num_tokens, vocab_size, count_cutoff = histogram.agg(
        total(col("count") * col("words")), total("words"), count_cutoff
    ).first()
    return (
        num_tokens,
        vocab_size,
        word_counts.where((col("count") > count_cutoff) | (col("hash") == END)),
    )


def _load_ranked_vocabulary(
    spark: SparkSession, model_dir: str
) -> tuple[Broadcast, np.ndarray]:
    """Load the ranked vocabulary and return its broadcast hashes and its counts, both indexed by token key."""
    words = spark.read.parquet(f"{model_dir}/words").toArrow()
    hashes = words["hash"].to_numpy()
    counts = words["count"].to_numpy()
    sort_indices = np.lexsort((hashes, -counts))
    sort_indices = sort_indices[hashes[sort_indices] != END]
    counts = np.concatenate(
        [[0], np.repeat(counts[hashes == END].sum(), 2), counts[sort_indices]]
    )
    return (
        spark.sparkContext.broadcast(
            np.concatenate([[PAD, START, END], hashes[sort_indices]])
        ),
        counts,
    )


def _compute_spread_backoffs(
    model: NgramModel, shards: DataFrame, counts: np.ndarray
) -> np.ndarray:
    """Compute backoff codes by token key for salted words, whose successors are split across shards."""
    backoffs = np.zeros(model.spread, np.uint8)
    shard_fan_outs = shards.select(inline(arrays_zip("keys", "fan_outs")))
    fan_outs = (
        shard_fan_outs.groupBy("keys")
        .agg(F.sum("fan_outs").alias("all"))
        .where("`all` > 0")
        .toArrow()
    )
    keys = fan_outs["keys"].to_numpy()
    backoffs[keys] = quantise(
        model.discount * fan_outs["all"].to_numpy() / counts[keys]
    )
    return backoffs


def _token_streams(
    hashes: Broadcast, sizes: SizeLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each block of texts with its token keys, including a start key before each text."""
    vocab_index = pd.Index(hashes.value.view(np.uint64))

    def encode_texts(texts: pa.Array) -> np.ndarray:
        word_hashes, offsets = hash_words(texts)
        word_hashes |= _HASHED_KEY_FLAG
        ranks = vocab_index.get_indexer(word_hashes)
        boundary_keys = np.tile(np.array([START, END], np.uint64), len(texts))
        return np.insert(
            np.where(ranks >= 0, ranks.view(np.uint64), word_hashes),
            np.repeat(offsets, 2)[1:-1],
            boundary_keys,
        )

    for block in slice_text_batches(batches, sizes.block_bytes):
        yield block, np.concatenate(
            [encode_texts(chunk["text"]) for chunk in slice_text_batches([block])]
        )


def _distinct_ngrams(stream: np.ndarray, order: int) -> tuple[Records, np.ndarray]:
    """Return a token stream's distinct n-grams and the index of the n-gram that starts at each position."""
    ngrams = [stream.astype(np.uint64)]
    while len(ngrams) < order:
        next_keys = np.append(ngrams[-1][1:], np.uint64(PAD))
        ngrams.append(np.where(stream == END, np.uint64(PAD), next_keys))
    return _deduplicate_ngrams(ngrams)


def _deduplicate_ngrams(ngrams: Records) -> tuple[Records, np.ndarray]:
    """Return the distinct n-grams, ordered by first key for better compression, and each input row's index into them.

    Sorting packed integers is several times faster than an argsort. Hash collisions may leave duplicates unmerged,
    which adds a record but does not change any sum.
    """
    num_rows = len(ngrams[0])
    first_keys = ngrams[0].astype(np.uint64)
    index_bits = num_rows.bit_length()
    hashes = reduce(chain, ngrams[1:], mix64(first_keys))
    packed = (
        (np.minimum(first_keys, (1 << 16) - 1) << 48 | hashes >> 16)
        >> index_bits
        << index_bits
    )
    packed |= np.arange(num_rows, dtype=np.uint64)
    packed.sort()
    sort_indices = (packed & (1 << index_bits) - 1).view(np.int64)
    sorted_ngrams = [keys[sort_indices] for keys in ngrams]
    is_new = change_mask(*sorted_ngrams)
    inverse_indices = np.empty(num_rows, np.int64)
    inverse_indices[sort_indices] = np.cumsum(is_new) - 1
    return [keys[is_new] for keys in sorted_ngrams], inverse_indices


def _emit_ngram_counts(
    model: NgramModel,
    hashes: Broadcast,
    sizes: SizeLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, stream in _token_streams(hashes, sizes, batches):
        ngrams, inverse_indices = _distinct_ngrams(stream, model.order)
        yield to_shuffle_blocks(
            [model.shard_of(ngrams), np.bincount(inverse_indices), *ngrams],
            model.shards,
        )


def _build_shard(
    model: NgramModel,
    spread_counts: np.ndarray,
    shard: int,
    received: Iterator[Records],
) -> Iterator[pa.RecordBatch]:
    _, counts, *ngrams = next(received)
    for _, *records in received:
        # Every block emits the common n-grams, so merge counts incrementally.
        counts, *ngrams = concat_records([(counts, *ngrams), records])
        ngrams, inverse_indices = _deduplicate_ngrams(ngrams)
        counts = np.bincount(inverse_indices, counts)
    trie = Trie.build(ngrams, counts, model.numbered, spread_counts, model.discount)
    # Each task attempt writes a unique file. Only the file referenced by the committed output is ever read.
    trie_path = f"tries/{shard}-{uuid.uuid4().hex}.arrow"
    trie.write(f"{model.folder}/{trie_path}")
    keys, fan_outs = (
        pa.array([values], pa.list_(pa.int64()))
        for values in trie.fan_outs(model.spread)
    )
    yield pa.record_batch(
        {"shard": [shard], "file": [trie_path], "keys": keys, "fan_outs": fan_outs}
    )


def _encode_blocks(
    hashes: Broadcast, sizes: SizeLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, stream in _token_streams(hashes, sizes, batches):
        doc_ids = pa.ListArray.from_arrays([0, len(block)], block["doc_id"])
        yield pa.record_batch(
            {
                "doc_ids": doc_ids,
                "size": [len(stream)],
                "planes": [compress_records([stream])],
            }
        )


def _decode_token_stream(blocks: pa.RecordBatch | pa.Table, row: int) -> np.ndarray:
    return decompress_records(
        blocks["size"][row].as_py(), blocks["planes"][row].as_py()
    )[0]


def _emit_lookup_requests(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            ngrams, _ = _distinct_ngrams(_decode_token_stream(batch, row), model.order)
            shards = model.shard_of(ngrams)
            reply_to = [
                np.full(len(shards), batch[name][row].as_py())
                for name in ("bin", "block")
            ]
            yield to_shuffle_blocks(
                [shards, *reply_to, _assign_request_ids(shards), *ngrams], model.shards
            )


def _assign_request_ids(shards: np.ndarray) -> np.ndarray:
    """Assign a block's request ids in shard order, since consecutive ids compress well in a shuffle block."""
    request_ids = np.empty(len(shards), np.int64)
    request_ids[
        np.argsort(shards.astype(np.min_scalar_type(shards.max())), kind="stable")
    ] = np.arange(len(shards))
    return request_ids


def _serve_lookup_requests(
    model: NgramModel, homes: int, shards: Iterator
) -> Iterator[pa.RecordBatch]:
    for _, batches in shards:
        first_batch = next(batches)
        # A shard that received no n-grams in training has no file. Its missing responses default to zero.
        if trie_path := first_batch["file"][0].as_py():
            trie = Trie.open(f"{model.folder}/{trie_path}", model.numbered)
            for (
                _,
                reply_buckets,
                block_ids,
                request_ids,
                *ngrams,
            ) in iter_record_batches(
                batch
                for source in ([first_batch.slice(1)], batches)
                for batch in source
            ):
                counts, *codes = trie.look_up(ngrams)
                yield to_shuffle_blocks(
                    [
                        reply_buckets,
                        block_ids,
                        request_ids,
                        counts * (ngrams[0] >= model.numbered),
                        *codes,
                    ],
                    homes,
                )


def _score_blocks(
    model: NgramModel, statistics: Broadcast, homes: Iterator
) -> Iterator[pa.RecordBatch]:
    for _, batches in homes:
        table = pa.Table.from_batches(batches)
        blocks = table.filter(table["block"].is_valid())
        responses = table.filter(table["block"].is_null()).to_batches()
        for row, block_id in enumerate(blocks["block"].to_pylist()):
            stream = _decode_token_stream(blocks, row)
            ngrams, inverse_indices = _distinct_ngrams(stream, model.order)
            request_id_by_position = _assign_request_ids(model.shard_of(ngrams))[
                inverse_indices
            ]
            lookup_results = [
                np.zeros(len(ngrams[0]), dtype)
                for dtype in [np.int64] + [np.uint8] * (2 * model.order - 2)
            ]
            for _, block_ids, request_ids, *columns in iter_record_batches(responses):
                block_rows = np.flatnonzero(block_ids == block_id)
                for values, response_values in zip(lookup_results, columns):
                    values[request_ids[block_rows]] = response_values[block_rows]
            scores = _interpolate(
                model,
                *statistics.value,
                stream,
                [values[request_id_by_position] for values in lookup_results],
            )
            yield pa.record_batch({"doc_id": blocks["doc_ids"][row].values, **scores})


def _interpolate(
    model: NgramModel,
    word_counts: np.ndarray,
    salted_backoffs: np.ndarray,
    stream: np.ndarray,
    lookup_results: Records,
) -> dict[str, np.ndarray]:
    """Score each text in a token stream from the trie lookup results for the n-gram starting at each position."""
    counts, *codes = lookup_results
    for values, lookup_table in ((counts, word_counts), (codes[0], salted_backoffs)):
        positions = np.flatnonzero(stream < len(lookup_table))
        values[positions] = lookup_table[stream[positions]]
    unigram_probs = (counts + model.prior) / (
        model.tokens + model.prior * (model.distinct + 1)
    )
    probabilities = unigram_probs.copy()
    for context_length, (backoffs, discounted) in enumerate(
        zip(codes[::2], codes[1::2]), 1
    ):
        # Back off with weight 1 if the context is unseen or extends into the previous text.
        probabilities[context_length:] *= np.where(
            backoffs > 0, CODE_VALUES[backoffs], 1
        )[:-context_length]
        probabilities[context_length:] += CODE_VALUES[discounted[:-context_length]]
    starts = np.flatnonzero(stream == START)
    unigram_probs[starts] = probabilities[starts] = 1
    counts[starts] = 0
    return {
        "n_tokens": np.diff(starts, append=len(stream)) - 1,
        "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
        "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
        "score": np.add.reduceat(np.log10(probabilities), starts),
    }
