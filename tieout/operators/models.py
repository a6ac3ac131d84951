"""Models that help resolve reconciliation exceptions.

Features are native column expressions, so training and scoring stay in the JVM. Rows with identical features are
aggregated into weighted examples before training, which reduces the data scanned per iteration.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    levenshtein,
    lit,
    log,
    log10,
    log1p,
    log2,
    md5,
    signum,
    size,
    struct,
    transform,
    try_divide,
    upper,
    when,
)

from tieout.frames import create_local_frame
from tieout.functions.columns import total
from tieout.functions.money import CENT, net_amount, magnitude_bucket
from tieout.functions.text import clean_key, words
from tieout.operators.audit import new_run_id
from tieout.operators.skew import balanced_join, lookup_join
from tieout.sources.staging import materialize, new_staging_path
from tieout.sources.stored import StoredTable

NUM_HASH_FEATURES = 1 << 15


@dataclass(frozen=True)
class _Model(ABC):
    """Base class for a model saved at ``path`` whose input is the array of feature tokens built by ``traits()``."""

    path: str

    @staticmethod
    @abstractmethod
    def traits() -> Column:
        """Return a row's feature tokens, which are the model's only input."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest model version registered in ``folder``."""
        versions = _model_registry(spark, folder).loads()
        if not versions:
            raise FileNotFoundError(f"{folder} holds no model")
        return cls(f"{folder}/{versions[-1]}")

    @classmethod
    def train(cls, df: DataFrame, label_col: str, folder: str | None = None) -> Self:
        """Train on rows with a non-null ``label_col`` and save the model as a new version in ``folder``."""
        spark, version = df.sparkSession, new_run_id()
        folder = folder or new_staging_path(spark, "model")
        labelled = df.select(
            cls.traits().alias("traits"), col(label_col).alias("answer")
        ).where(isnotnull("answer"))
        examples = materialize(
            labelled.groupBy("traits", "answer").agg(count("*").alias("weight"))
        )
        cls._fit(examples, f"{folder}/{version}")
        _model_registry(spark, folder).append(
            version, examples.agg(total("weight").alias("training_rows"))
        )
        return cls(f"{folder}/{version}")

    @classmethod
    @abstractmethod
    def _fit(cls, examples: DataFrame, path: str) -> None:
        """Fit on distinct examples of features (``traits``), label (``answer``) and ``weight``, and save the model."""


class _BinaryClassifier(_Model):
    """Logistic regression over hashed features."""

    REGULARIZATION: float

    @classmethod
    def _fit(cls, examples: DataFrame, path: str) -> None:
        examples = examples.withColumn("label", col("answer").cast("double"))
        labels = examples.select("label").distinct().collect()
        create_local_frame(examples.sparkSession, labels, "label double").coalesce(
            1
        ).write.parquet(f"{path}/answers")
        if len(labels) == 2:
            estimator = LogisticRegression(
                weightCol="weight", regParam=cls.REGULARIZATION, standardization=False
            )
            estimator.setMaxIter(25).fit(_hash_features(examples)).save(
                f"{path}/regression"
            )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col``, which is never null."""
        labels = [
            row.label
            for row in df.sparkSession.read.parquet(f"{self.path}/answers").collect()
        ]
        if len(labels) < 2:
            return df.withColumn(output_col, lit(labels[0] if labels else 0.5))
        model = LogisticRegressionModel.load(f"{self.path}/regression")
        scored = model.transform(_hash_features(df.withColumn("traits", self.traits())))
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )


class MissingPostingClassifier(_BinaryClassifier):
    """Predicts the probability that a statement line will never be posted, using features available on arrival."""

    REGULARIZATION = 0.001

    @staticmethod
    def traits() -> Column:
        features = {
            "type": upper("transaction_type"),
            "channel": col("channel"),
            "currency": col("currency"),
            "size": magnitude_bucket(col("amount")),
        }
        return concat(words("description"), _to_feature_tokens(features))


class MatchScorer(_BinaryClassifier):
    """Predicts the probability that the ``bank_line`` and ``ledger_line`` structs are the same transaction."""

    REGULARIZATION = 0.002

    @staticmethod
    def traits() -> Column:
        bank = col("bank_line")
        ledger = col("ledger_line")
        ledger_net = net_amount("ledger_line.debit_amount", "ledger_line.credit_amount")
        bank_abs = F.abs(bank["amount"])
        ledger_abs = F.abs(ledger_net)
        amount_diff = F.abs(bank_abs - ledger_abs)
        diff_bucket = (
            when(amount_diff == 0, "equal")
            .when(amount_diff <= CENT, "cent")
            .when(
                (bank_abs == 10 * ledger_abs) | (ledger_abs == 10 * bank_abs), "tenfold"
            )
            .when(amount_diff <= 10, "near")
            .when(amount_diff > 10, "far")
        )
        days_late = datediff(ledger["posting_date"], bank["transaction_date"])
        edit_distance = levenshtein(
            clean_key(bank["reference_number"]),
            clean_key(ledger["reference_number"]),
            3,
        )
        bank_words, ledger_words = (
            array_distinct(words(line["description"])) for line in (bank, ledger)
        )
        shared_word_count = size(array_intersect(bank_words, ledger_words))
        features = {
            "amounts": diff_bucket,
            "relative_gap": floor(
                log10(try_divide(amount_diff, greatest(bank_abs, ledger_abs)))
            ),
            "signs_cancel": signum(bank["amount"]) == -signum(ledger_net),
            "days_late": signum(days_late) * ceil(log2(F.abs(days_late) + 1)),
            "same_currency": upper(bank["currency"]) == upper(ledger["currency"]),
            "typos": when(ledger["reference_number"].rlike("[0-9]"), edit_distance),
            "same_start": get(bank_words, 0) == get(ledger_words, 0),
            "same_text": bank["description"] == ledger["description"],
            "shared_words": F.round(
                3 * try_divide(shared_word_count, size(ledger_words))
            ),
        }
        return _to_feature_tokens(features)


class AccountClassifier(_Model):
    """Predicts a posting's ledger account from its description, amounts and currency.

    Naive Bayes stored as one row per observed feature-account pair, so neither has a cardinality limit. Distinct
    postings are scored with a join. The model is overconfident: use its confidence for ranking, not as a probability.
    """

    SMOOTHING = 0.05

    # Bias feature added to every posting to include each account's prior.
    _ALWAYS = "#"

    @staticmethod
    def traits() -> Column:
        side = (
            when(net_amount() > 0, "debit")
            .when(net_amount() < 0, "credit")
            .otherwise("neither")
        )
        # "Invoice settled" is a payable or a receivable depending on the side, so prefix each word with the side.
        word_tokens = transform(
            words("description"), lambda word: concat_ws(":", side, word)
        )
        size_bucket = concat_ws(":", side, magnitude_bucket(net_amount()))
        return concat(
            word_tokens,
            _to_feature_tokens({"size": size_bucket, "currency": col("currency")}),
        )

    @classmethod
    def _fit(cls, examples: DataFrame, path: str) -> None:
        """Save the weights. An account's score sums ``boost + cost * known feature count`` over a posting's features."""
        exploded = examples.select(
            explode(array_distinct("traits")).alias("trait"), "answer", "weight"
        )
        counts = materialize(
            exploded.groupBy("trait", "answer").agg(F.sum("weight").alias("seen"))
        )
        smoothing_mass = cls.SMOOTHING * counts.select("trait").distinct().count()
        feature_weights = counts.select(
            "trait", "answer", log1p(col("seen") / cls.SMOOTHING), lit(0.0)
        )
        total_features = F.sum(size(array_distinct("traits")) * col("weight"))
        account_weights = examples.groupBy(lit(cls._ALWAYS), "answer")
        account_weights = account_weights.agg(
            log(F.sum("weight")), log(cls.SMOOTHING / (total_features + smoothing_mass))
        )
        feature_weights.union(account_weights).toDF(
            "trait", "account", "boost", "cost"
        ).write.parquet(path)

    def predict(self, postings: DataFrame) -> DataFrame:
        """Add ``predicted_code`` and its ``confidence``. Both are null if the training set was empty."""
        weights = postings.sparkSession.read.parquet(self.path)
        features = array_sort(array_distinct(self.traits()))
        keyed_postings = postings.withColumn("_input", md5(array_join(features, "\n")))
        inputs = materialize(
            keyed_postings.select("_input", features.alias("traits")).distinct()
        )
        input_features = inputs.select(
            "_input", explode(array_append("traits", self._ALWAYS)).alias("trait")
        )
        known_features = lookup_join(
            input_features, weights.select("trait").distinct(), ["trait"], "left_semi"
        )
        input_window = Window.partitionBy("_input")
        known_features = materialize(
            known_features.withColumn("known", count("*").over(input_window) - 1)
        )
        # Cast to decimal so that the score doesn't depend on summation order.
        term = (col("boost") + col("cost") * col("known")).cast("decimal(18,6)")
        scores = (
            balanced_join(known_features, weights, ["trait"])
            .groupBy("_input", "account")
            .agg(F.sum(term).alias("score"))
        )
        score_gaps = scores.withColumn(
            "behind", F.max("score").over(input_window) - col("score")
        )
        predictions = score_gaps.groupBy("_input").agg(
            F.min(struct("behind", "account"))["account"].alias("predicted_code"),
            F.round(1 / F.sum(exp(-col("behind"))), 6).alias("confidence"),
        )
        return lookup_join(keyed_postings, materialize(predictions), ["_input"]).drop(
            "_input"
        )


def _model_registry(spark: SparkSession, folder: str) -> StoredTable:
    """Return the registry of model versions in ``folder``. A version is registered only after it is fully saved."""
    return StoredTable(spark, f"{folder}/trainings")


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(df)


def _to_feature_tokens(features: dict[str, Column]) -> Column:
    """Encode each feature as ``#name=value``. A null yields just ``#name``, so a missing value is also a feature."""
    return array(
        *[
            concat_ws("=", lit(f"#{name}"), value.cast("string"))
            for name, value in features.items()
        ]
    )
