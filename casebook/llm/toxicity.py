"""Toxicity scoring with a sparse logistic regression trained by FTRL-Proximal.

Features are hashed unigrams, bigrams and skip-grams. Spark hashes and counts them over a bounded
sample of labelled texts and selects those associated with the label. The online optimiser from
McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013), uses a per-feature learning
rate, and its L1 penalty leaves most weights at exactly zero. The non-zero weights are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.draws import deterministic_uniform
from casebook.functions.text import column
from casebook.llm.words import ALPHANUMERIC_TABLE, HashedWords
from casebook.llm.workers import apply_text_udf
from casebook.schema import SEED
from casebook.sources.folders import read_json, write_json
from casebook.sources.scratch import pin

# Word offsets for each feature type: unigram, bigram and skip-gram.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))

_PREFILTER_MASK = 2**20 - 1
# Additive smoothing: pseudo-documents per feature, split in proportion to the class sizes.
_PRIOR_DOCUMENTS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits, FTRL learning-rate parameters (``alpha``, ``beta``) and per-epoch penalties.

    Training uses at most ``max_rows_per_class`` labelled documents per class. A feature is
    selected if its G statistic against the label is at least ``min_evidence``. Only the top
    ``max_features`` are kept, which bounds the model size.
    """

    max_rows_per_class: int = 5000
    max_features: int = 2**16
    min_evidence: float = 12.0
    epochs: int = 6
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.0
    seed: int = SEED


def _hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and 32-bit hash of every occurrence, one feature type at a time."""
    words = HashedWords(texts, lambda text: text.translate(ALPHANUMERIC_TABLE).split())
    for offsets in NGRAM_OFFSETS:
        text_ids, hashes = words.grams(offsets)
        yield text_ids, (hashes >> 32).view(np.int64)


def _extract_feature_sets(texts: pa.Array) -> pa.Array:
    keys = np.sort(
        np.concatenate(
            [text_ids << 32 | hashes for text_ids, hashes in _hash_features(texts)]
        )
    )
    keys = keys[np.diff(keys, prepend=-1) > 0]
    offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), keys & 0xFFFFFFFF)


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 * (1 + np.tanh(margin / 2))


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: sorted feature hashes, their non-zero weights, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Prefilter on low hash bits that rejects most unknown features far faster than a search."""
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[self.features & _PREFILTER_MASK] = True
        return prefilter

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each UTF-8 text is toxic. A feature counts once per text."""
        margins = np.full(len(texts), self.bias)
        for text_ids, hashes in _hash_features(texts):
            is_candidate = self._sieve[hashes & _PREFILTER_MASK]
            text_ids = text_ids[is_candidate]
            hashes = hashes[is_candidate]
            indices = np.searchsorted(self.features[:-1], hashes)
            hits = np.unique(
                (text_ids << 32 | indices)[self.features[indices] == hashes]
            )
            margins += np.bincount(
                hits >> 32, self.weights[hits & 0xFFFFFFFF], len(texts)
            )
        return pa.array(_sigmoid(margins))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single small JSON file."""
        write_json(
            spark, path, [self.features.tolist(), self.weights.tolist(), self.bias]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        features, weights, bias = read_json(spark, path)
        return cls(np.array(features, np.int64), np.array(weights, float), bias)


def fit_ftrl_proximal(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    feature_values: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Train on ``examples``, each an array of active feature indices, and return the weights.

    An active feature takes its value from ``feature_values``. The last is the unpenalised bias.
    """
    z, squared_gradients = np.zeros((2, len(feature_values)))
    penalty_scale = config.epochs * (
        np.arange(len(feature_values)) < len(feature_values) - 1
    )
    l1 = config.l1 * penalty_scale
    l2 = config.l2 * penalty_scale

    def compute_weights(idx: np.ndarray) -> np.ndarray:
        inverse_rate = (config.beta + np.sqrt(squared_gradients[idx])) / config.alpha
        return (
            -np.sign(z[idx])
            * np.maximum(np.abs(z[idx]) - l1[idx], 0)
            / (inverse_rate + l2[idx])
        )

    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        for i in rng.permutation(len(examples)):
            idx = examples[i]
            weights = compute_weights(idx)
            old_sum_sq = squared_gradients[idx]
            gradient = (
                _sigmoid(weights @ feature_values[idx]) - labels[i]
            ) * feature_values[idx]
            squared_gradients[idx] = new_sum_sq = old_sum_sq + gradient**2
            z[idx] += (
                gradient
                - (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / config.alpha * weights
            )
    return compute_weights(np.arange(len(feature_values)))


def _sample_per_class(labels: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return a seeded random sample of up to ``max_rows_per_class`` rows from each class."""
    sort_keys = deterministic_uniform(F.col("id"), config.seed, "toxicity"), "id"
    clean_df, toxic_df = (
        labels.filter(F.col("label") == label)
        .orderBy(*sort_keys)
        .limit(config.max_rows_per_class)
        for label in (0, 1)
    )
    return clean_df.union(toxic_df)


def _count_by_class(labelled_df: DataFrame) -> np.ndarray:
    return np.array(
        labelled_df.agg(*(F.count_if(F.col("label") == c) for c in (0, 1))).first()
    )


def _x_log_x(*counts: Column) -> Column:
    return sum(count * F.log(F.greatest(count, F.lit(1))) for count in counts)


def _select_features(
    examples: DataFrame, class_counts: np.ndarray, config: TrainingConfig
) -> DataFrame:
    """Select features by G-test, each with its absolute log-count ratio as ``value``.

    Scaling by this ratio lets a discriminative word outweigh common ones after a few examples
    (Wang and Manning, "Baselines and Bigrams", 2012).
    """
    n_clean, n_toxic = map(F.lit, class_counts.tolist())
    clean = F.col("clean")
    toxic = F.col("toxic")
    n = n_clean + n_toxic
    counts_df = (
        examples.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic"))
    )
    cell_terms = _x_log_x(clean, toxic, n_clean - clean, n_toxic - toxic, n)
    g_statistic = 2 * (
        cell_terms - _x_log_x(clean + toxic, n - clean - toxic, n_clean, n_toxic)
    )
    prior = _PRIOR_DOCUMENTS / n
    ratio = (F.try_divide(toxic, n_toxic) + prior) / (
        F.try_divide(clean, n_clean) + prior
    )
    scored_df = counts_df.select(
        "feature", g_statistic.alias("g"), F.abs(F.log(ratio)).alias("value")
    )
    significant_df = scored_df.filter(
        (F.col("g") >= config.min_evidence) & F.col("value").isNotNull()
    )
    return significant_df.orderBy(F.desc("g"), "feature").limit(config.max_features)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``, using only text features.

    Other labels and null ids are ignored, and duplicate (text, label) pairs count once. The bias
    is corrected for unequal class sampling rates. If either class is missing, the model gives
    every text the same score: the fraction of toxic examples, with add-one smoothing.
    """
    labels_df = labels.select(
        column(id_column).alias("id"), column(label_column).cast("int").alias("label")
    )
    texts_df = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    sample_df = (
        texts_df.join(F.broadcast(_sample_per_class(labels_df, config)), "id")
        .drop("id")
        .distinct()
    )
    features = apply_text_udf(
        sample_df, "text", _extract_feature_sets, "array<bigint>"
    ).alias("features")
    examples = pin(
        sample_df.select(F.xxhash64("text", "label").alias("order"), "label", features)
    )
    if (class_counts := _count_by_class(examples)).min() == 0:
        bias = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), bias)
    selected = (
        _select_features(examples, class_counts, config).toArrow().sort_by("feature")
    )
    hashes = selected["feature"].to_numpy()
    values = np.append(selected["value"].to_numpy(), 1.0)

    @F.arrow_udf("array<int>")
    def to_feature_indices(feature_sets: pa.Array) -> pa.Array:
        indices = pc.index_in(feature_sets.values, pa.array(hashes))
        valid_offsets = np.append(0, np.cumsum(indices.is_valid())).astype(np.int32)
        return pa.ListArray.from_arrays(
            valid_offsets[feature_sets.offsets], indices.drop_null()
        )

    train_table = (
        examples.withColumn("features", to_feature_indices("features"))
        .toArrow()
        .sort_by("order")
    )
    indices_with_bias = [
        np.append(idx, len(hashes)) for idx in train_table["features"].to_numpy()
    ]
    weights = (
        fit_ftrl_proximal(
            indices_with_bias, train_table["label"].to_numpy(), values, config
        )
        * values
    )
    clean_sample_rate, toxic_sample_rate = np.minimum(
        1, config.max_rows_per_class / _count_by_class(labels_df)
    )
    nonzero = np.flatnonzero(weights[:-1])
    bias = weights[-1] + math.log(clean_sample_rate / toxic_sample_rate)
    return ToxicityModel(hashes[nonzero], weights[nonzero], float(bias))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1. Null and empty texts are scored on the bias alone."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = apply_text_udf(
        docs,
        text_column,
        lambda texts: broadcast_model.value.probabilities(texts),
        "double",
    )
    return docs.withColumn("toxicity", score)
