"""A toxicity classifier: logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Features are hashed unigrams, word stems, bigrams and skip-grams. Repeated occurrences produce additional features,
which distinguish sustained abuse from a single mention. Predictive words are rare compared with neutral ones, so each
feature is scaled by its association with the toxic class, following Wang and Manning (2012). L1 regularization leaves
a few thousand non-zero weights, which are serialized with the scoring tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, sqrt, xxhash64

from tieout.frames import materialise, union_by_name
from tieout.functions.columns import column
from tieout.llm.batches import (
    to_byte_buffers,
    offsets_to_row_indices,
    run_starts,
    make_text_udf,
)
from tieout.llm.documents import text_or_empty
from tieout.llm.words import chain, hash_spans, mix64, find_runs
from tieout.sources.staging import materialize

# The hashed feature space has 2 ** FEATURE_BITS dimensions.
FEATURE_BITS = 22
STEM_BYTES = (4, 6)
PAIR_DISTANCES = (1, 2)
RECURRENCES = (2, 3)
DEFAULT_THRESHOLD = 0.3

# The bias term is stored after all hashed features.
_BIAS_INDEX = 1 << FEATURE_BITS

# Z-score for the Wilson lower bound on a feature's toxic rate.
_WILSON_Z = 2.0

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.01
    epochs: int = 6

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulated adjusted gradients ``z`` and squared gradients ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sparse linear model: the feature indices and values of the non-zero weights, including the bias."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. Text that is null or has no words uses only the bias."""
        return make_text_udf(self._scorer, "double")(text)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(
            pa.table({"feature": self.features, "weight": self.weights})
        ).write.parquet(path)

    @classmethod
    def of(cls, weights: DataFrame) -> ToxicityModel:
        """Load a model from a DataFrame with ``feature`` and ``weight`` columns, as written by ``save``."""
        table = weights.toArrow()
        return cls(table["feature"].to_numpy(), table["weight"].to_numpy())

    def _scorer(self):
        dense_weights = np.zeros(_BIAS_INDEX + 1, np.float32)
        dense_weights[self.features] = self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            features, offsets = _extract_features(texts)
            return pa.array(
                _sigmoid(
                    np.bincount(
                        offsets_to_row_indices(offsets),
                        dense_weights[features],
                        len(texts),
                    )
                    + float(dense_weights[_BIAS_INDEX])
                )
            )

        return score_batch


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples_per_class: int = 10_000,
    ftrl: FtrlParams = FtrlParams(),
) -> ToxicityModel:
    """Train a model on the full text of the documents labelled 0 or 1 in ``labels``.

    Up to ``max_examples_per_class`` documents per class are sampled by a hash of the id and weighted to correct for
    downsampling. Feature extraction and selection run in parallel; a single task then runs the updates on the filtered
    examples. The model doesn't depend on how the input is partitioned.

    Null labels and ids are ignored. An id with both labels is toxic, and an id with several texts uses the one that
    sorts first. With no toxic labels, every text scores below 0.01. With no labelled text, all get the class prior.
    """
    doc_labels = labels.select(
        column(id_column).alias("id"), column(label_column).cast("int").alias("label")
    )
    valid_labels = doc_labels.where("id IS NOT NULL AND label IN (0, 1)")
    doc_labels = materialize(
        valid_labels.groupBy("id").agg(F.max("label").alias("label"))
    )
    class_sizes = {0: 0, 1: 0, **dict(doc_labels.groupBy("label").count().collect())}
    class_dfs = [
        doc_labels.where(col("label") == label).withColumn("draw", xxhash64("id"))
        for label in class_sizes
    ]
    sample = materialise(
        union_by_name(
            df.orderBy("draw").limit(max_examples_per_class) for df in class_dfs
        )
    )

    texts = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    sampled_texts = (
        texts.join(broadcast(sample), "id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
    features = make_text_udf(lambda: _extract_feature_lists, "array<int>")(col("text"))
    examples = materialize(
        sampled_texts.select("draw", "label", features.alias("features"))
    )
    prior = math.log((class_sizes[1] + 0.01) / (class_sizes[0] + 1))
    if examples.isEmpty():
        return ToxicityModel(
            np.array([_BIAS_INDEX], np.int32), np.array([prior], np.float32)
        )

    evidence = _select_toxic_features(examples)
    filtered_examples = examples.mapInArrow(
        partial(_filter_selected_features, evidence), examples.schema
    )
    class_weights = {
        label: max(1.0, size / max_examples_per_class)
        for label, size in class_sizes.items()
    }
    fit = partial(_fit, ftrl, evidence, class_weights, prior)
    shuffled = filtered_examples.repartition(1).sortWithinPartitions("draw")
    return ToxicityModel.of(shuffled.mapInArrow(fit, "feature int, weight float"))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label: 1 if the score is at least ``threshold``, otherwise 0."""
    scored = docs.withColumn("score", model.score(column(text_column)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    return docs.where(model.score(column(text_column)) < threshold)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct feature indices, and the per-text offsets into it."""
    data, offsets = to_byte_buffers(pc.utf8_lower(texts))
    starts, sizes, word_offsets = find_runs(_IS_WORD_BYTE[data], offsets)
    word_hashes = hash_spans(data, starts, sizes)
    text_indices = offsets_to_row_indices(word_offsets).astype(np.uint64)
    feature_groups = [(text_indices, word_hashes)]
    for stem_size in STEM_BYTES:
        long_words = np.flatnonzero(sizes >= stem_size)
        feature_groups.append(
            (
                text_indices[long_words],
                mix64(
                    hash_spans(
                        data, starts[long_words], np.full(len(long_words), stem_size)
                    )
                ),
            )
        )
    for distance in PAIR_DISTANCES:
        same_text = text_indices[distance:] == text_indices[:-distance]
        pair_hashes = chain(
            word_hashes[:-distance] + np.uint64(distance), word_hashes[distance:]
        )
        feature_groups.append(
            (text_indices[distance:][same_text], pair_hashes[same_text])
        )
    keys, counts = _count_values(
        [_pack_text_feature_keys(*group) for group in feature_groups]
    )
    keys_by_min_count = {
        min_count: keys[counts >= min_count] for min_count in RECURRENCES
    }
    recurrence_keys = [
        _pack_text_feature_keys(
            repeated >> FEATURE_BITS, chain(repeated & _BIAS_INDEX - 1, min_count)
        )
        for min_count, repeated in keys_by_min_count.items()
    ]
    keys = _count_values([keys, *recurrence_keys])[0].view(np.int64)
    return keys & _BIAS_INDEX - 1, np.searchsorted(
        keys, np.arange(len(texts) + 1) << FEATURE_BITS
    )


def _pack_text_feature_keys(texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each text index and feature hash into one integer key, so that a single sort orders by both."""
    return texts << FEATURE_BITS | hashes >> 64 - FEATURE_BITS


def _count_values(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values across all arrays in ascending order, and their counts."""
    values = np.sort(np.concatenate(arrays))
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features, offsets = _extract_features(texts)
    return pa.ListArray.from_arrays(offsets, features.astype(np.int32))


def _select_toxic_features(examples: DataFrame) -> pa.Table:
    """Select features that predict toxicity, with a ``scale`` up to 1 from the toxic rate's Wilson lower bound."""
    toxic_count, total_count = examples.agg(
        F.sum(F.size("features") * col("label")), F.sum(F.size("features"))
    ).first()
    base_rate = (toxic_count or 0) / ((total_count or 0) + 1)
    by_feature = examples.select(explode("features").alias("feature"), "label").groupBy(
        "feature"
    )
    counts = by_feature.agg(count("*").alias("texts"), F.sum("label").alias("toxic"))
    rate = col("toxic") / col("texts")
    z2_over_n = _WILSON_Z**2 / col("texts")
    lower_bound = (
        rate
        + z2_over_n / 2
        - sqrt(z2_over_n * rate * (1 - rate) + z2_over_n * z2_over_n / 4)
    ) / (1 + z2_over_n)
    return (
        counts.select(
            "feature", ((lower_bound - base_rate) / (1 - base_rate)).alias("scale")
        )
        .where("scale > 0")
        .toArrow()
    )


def _feature_scales(evidence: pa.Table) -> np.ndarray:
    scales = np.zeros(_BIAS_INDEX + 1, np.float32)
    scales[evidence["feature"].to_numpy()] = evidence["scale"].to_numpy()
    scales[_BIAS_INDEX] = 1
    return scales


def _filter_selected_features(
    evidence: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    is_selected = _feature_scales(evidence) > 0
    for batch in batches:
        features = batch["features"].values.to_numpy()
        offsets = batch["features"].offsets.to_numpy()
        selected_indices = np.flatnonzero(is_selected[features])
        feature_lists = pa.ListArray.from_arrays(
            np.searchsorted(selected_indices, offsets), features[selected_indices]
        )
        yield pa.record_batch(
            {"draw": batch["draw"], "label": batch["label"], "features": feature_lists}
        )


def _fit(
    ftrl: FtrlParams,
    evidence: pa.Table,
    class_weights: Mapping[int, float],
    prior: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    examples = [
        (np.append(features.values.to_numpy(), np.int32(_BIAS_INDEX)), label)
        for batch in batches
        for features, label in zip(batch["features"], batch["label"].to_pylist())
    ]
    scales = _feature_scales(evidence)
    min_class_weight = min(class_weights.values())
    z = np.zeros(_BIAS_INDEX + 1)
    n = np.zeros(_BIAS_INDEX + 1)
    for indices, label in examples * ftrl.epochs:
        values, prev_n = scales[indices], n[indices]
        weights = ftrl.weights(z[indices], prev_n)
        gradient = (
            (_sigmoid(prior + weights @ values) - label)
            * class_weights[label]
            / min_class_weight
            * values
        )
        n[indices] = prev_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(n[indices]) - np.sqrt(prev_n)) / ftrl.alpha * weights
        )
    nonzero = np.append(np.flatnonzero(np.abs(z[:_BIAS_INDEX]) > ftrl.l1), _BIAS_INDEX)
    weights = ftrl.weights(z[nonzero], n[nonzero]) * scales[nonzero] + prior * (
        nonzero == _BIAS_INDEX
    )
    yield pa.record_batch(
        {"feature": nonzero.astype(np.int32), "weight": weights.astype(np.float32)}
    )


def _sigmoid(logit):
    return 1 / (1 + np.exp(-np.clip(logit, -35, 35)))
