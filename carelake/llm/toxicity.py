"""Toxicity scoring with logistic regression trained by FTRL-Proximal (McMahan et al., 2013).

Features are binary indicators of word n-grams and skip-grams, so a few insults carry the same
weight in a long text as in a short one. They are hashed to 64 bits because, in a small hash table,
a long clean text would be likely to collide with a toxic feature. L1 regularization drives nearly
all weights to exactly zero, and only the nonzero weights are stored and broadcast.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from carelake.llm.arrays import (
    Words,
    combine_hashes,
    factorize,
    find_in_sorted,
    hash_values,
    parent_indices,
    chunk_by_size,
)
from carelake.llm.columns import (
    CHUNK_BYTES,
    ColumnOrName,
    map_texts,
    share,
    with_struct_fields,
)
from carelake.llm.training import Parameters, Sample, SampleLimits, fit_on_sample

_ASCII_SEPARATORS = bytes(range(33)) + string.punctuation.encode()
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters for feature extraction and FTRL training.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.

    A skip-gram is a pair of words with 1 to `longest_skip` words between them. A feature is kept
    only if it occurs in at least `min_documents` sampled texts. Each step drops a random `dropout`
    fraction of the features, so that co-occurring insults each learn to be predictive on their own.
    """

    longest_ngram: int = 2
    longest_skip: int = 1
    min_documents: int = 3
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 20.0
    l2: float = 0.0
    dropout: float = 0.3
    epochs: int = 16
    seed: int = 0
    sample: SampleLimits = SampleLimits(rows_per_class=8000, text_bytes=64 * 2**20)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of sorted feature hashes with nonzero weights. The sample bounds its size."""

    settings: FtrlSettings
    features: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        settings: FtrlSettings = FtrlSettings(),
        id: str = "doc_id",
        text: str = "text",
    ) -> "ToxicityModel":
        """Train a binary classifier on a bounded sample, using only text features.

        Nulls and labels other than 0 or 1 are ignored, and duplicate rows count once. With no
        training examples, every text scores 0.5.
        """
        parameters = fit_on_sample(
            documents.select(id, text),
            labels.select(id, label),
            2,
            settings.sample,
            lambda sample: _fit_ftrl(sample, settings),
        )
        return cls(settings, **parameters)

    def probability(self, text: ColumnOrName) -> Column:
        """Return the probability of label 1. A text with no words is scored by the intercept."""
        broadcast = share((self.settings, self.features, self.weights, self.intercept))

        def score_batch(texts: pa.Array) -> pa.Array:
            settings, features, weights, intercept = broadcast.value
            text_idx, feature_idx = _match_known_features(features, texts, settings)
            margins = (
                np.bincount(text_idx, weights[feature_idx], len(texts)) + intercept
            )
            return pa.array(_sigmoid(margins))

        return map_texts(text, score_batch, "double")


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`: 1 if `score >= threshold`, else 0.

    Rows are scored independently, without a shuffle, so duplicate rows get the same score.
    """
    scored_df = with_struct_fields(
        documents, struct(model.probability(text).alias("score"))
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


class FtrlOptimizer:
    """FTRL-Proximal optimizer.

    Weights are derived from two per-coordinate accumulators, `_pull` and `_squares` (z and n in
    the paper).
    """

    def __init__(self, num_coordinates: int, settings: FtrlSettings):
        self._settings = settings
        self._pull = np.zeros(num_coordinates)
        self._squares = np.zeros(num_coordinates)

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        settings, z = self._settings, self._pull[indices]
        denominator = (
            settings.beta + np.sqrt(self._squares[indices])
        ) / settings.alpha + settings.l2
        return (np.clip(z, -settings.l1, settings.l1) - z) / denominator

    def learn(self, indices: np.ndarray, label: int, importance: float) -> None:
        """Apply one update for an example that is 1 at the distinct `indices` and 0 elsewhere."""
        weights = self.weights(indices)
        old_squares = self._squares[indices]
        gradient = importance * (_sigmoid(weights.sum()) - label)
        new_squares = self._squares[indices] = old_squares + gradient**2
        sigma = (np.sqrt(new_squares) - np.sqrt(old_squares)) / self._settings.alpha
        self._pull[indices] += gradient - sigma * weights


def _fit_ftrl(sample: Sample, settings: FtrlSettings) -> Parameters:
    sizes = pc.binary_length(sample.texts).to_numpy()
    chunks = [
        sample.texts[chunk_slice] for chunk_slice in chunk_by_size(sizes, CHUNK_BYTES)
    ]
    features = _find_frequent_features(chunks, settings)
    examples = [
        row
        for texts in chunks
        for row in _feature_indices_by_text(features, texts, settings)
    ]
    intercept_idx = len(features)
    rng = np.random.default_rng(settings.seed)
    optimizer = FtrlOptimizer(intercept_idx + 1, settings)
    for _ in range(settings.epochs):
        for indices, label, importance in zip(examples, sample.labels, sample.weights):
            active_indices = indices[rng.random(len(indices)) >= settings.dropout]
            optimizer.learn(np.append(active_indices, intercept_idx), label, importance)
    weights = optimizer.weights()
    nonzero = np.flatnonzero(weights[:-1])
    return {
        "features": features[nonzero],
        "weights": weights[nonzero],
        "intercept": weights[-1],
    }


def _find_frequent_features(
    chunks: list[pa.Array], settings: FtrlSettings
) -> np.ndarray:
    """Return the sorted feature hashes that meet `min_documents`, counting by hash range."""
    range_starts = np.arange(1, 16, dtype=np.uint64) << np.uint64(60)
    partitioned_hashes = []
    for texts in chunks:
        text_idx, hashes = _extract_features(texts, settings)
        order = np.lexsort([text_idx, hashes])
        text_idx, hashes = text_idx[order], hashes[order]
        hashes = np.delete(
            hashes, np.flatnonzero((np.diff(hashes) == 0) & (np.diff(text_idx) == 0))
        )
        partitioned_hashes.append(
            np.split(hashes, np.searchsorted(hashes, range_starts))
        )
    frequent = [np.empty(0, np.uint64)]
    for parts in zip(*partitioned_hashes):
        hashes, doc_counts = np.unique(np.concatenate(parts), return_counts=True)
        frequent.append(hashes[doc_counts >= settings.min_documents])
    return np.concatenate(frequent)


def _feature_indices_by_text(
    vocabulary: np.ndarray, texts: pa.Array, settings: FtrlSettings
) -> list[np.ndarray]:
    """Return the vocabulary indices of each text's features."""
    text_idx, feature_idx = _match_known_features(vocabulary, texts, settings)
    return np.split(
        feature_idx.astype(np.int32),
        np.searchsorted(text_idx, np.arange(1, len(texts))),
    )


def _match_known_features(
    vocabulary: np.ndarray, texts: pa.Array, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature index) pairs for features in the vocabulary."""
    text_idx, hashes = _extract_features(texts, settings)
    found, feature_idx = find_in_sorted(vocabulary, hashes)
    pairs = np.sort(text_idx[found] << 32 | feature_idx)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 2**32)


def _extract_features(
    texts: pa.Array, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every lowercase word n-gram and skip-gram."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    words = Words.split(normalized, _ASCII_SEPARATORS)
    word_ids, unique_words = factorize(words.values)
    token_hashes = hash_values(unique_words)[word_ids]
    token_text_idx = parent_indices(words.counts)
    ngrams = [range(length) for length in range(1, settings.longest_ngram + 1)]
    skipgrams = [(0, skip + 1) for skip in range(1, settings.longest_skip + 1)]
    text_idx, hashes = [], []
    for offsets in ngrams + skipgrams:
        starts = words.window_starts(offsets[-1] + 1)
        gram_hashes = token_hashes[starts]
        for offset in offsets[1:]:
            gram_hashes = combine_hashes(
                gram_hashes + np.uint64(offset), token_hashes[starts + offset]
            )
        text_idx.append(token_text_idx[starts])
        hashes.append(gram_hashes)
    return np.concatenate(text_idx), np.concatenate(hashes)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
