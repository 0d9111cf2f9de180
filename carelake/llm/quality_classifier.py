"""A fastText-style text classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and each word's character n-grams are hashed into a learned embedding table. A
document is represented by the mean of its embeddings, which a softmax layer maps to class
probabilities. Case and punctuation are preserved because they are strong quality signals.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from carelake.llm.arrays import (
    Words,
    get_string_buffers,
    code_points,
    combine_hashes,
    factorize,
    hash_values,
    parent_indices,
)
from carelake.llm.columns import ColumnOrName, map_texts, share, with_struct_fields
from carelake.llm.training import Parameters, Sample, SampleLimits, fit_on_sample

# Minimum probability for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.7

# Cache features because each document in a small sample is drawn many times, however long it is.
_EXAMPLE_CACHE_SIZE = 512


@dataclass(frozen=True)
class SubwordSettings:
    """Hyperparameters. The model has `buckets` * `dimensions` weights regardless of corpus size."""

    classes: int = 2
    buckets: int = 2**18
    dimensions: int = 8
    shortest_ngram: int = 2
    longest_ngram: int = 4
    steps: int = 4000
    embedding_rate: float = 2.0
    output_rate: float = 0.05
    seed: int = 0
    sample: SampleLimits = SampleLimits(rows_per_class=2000, text_bytes=32 * 2**20)


@dataclass(frozen=True)
class SubwordClassifier:
    settings: SubwordSettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        settings: SubwordSettings = SubwordSettings(),
        id: str = "doc_id",
        text: str = "text",
    ) -> "SubwordClassifier":
        """Train on a bounded sample to predict zero-based class labels from text alone.

        Null and unknown labels are ignored, and duplicate rows count once. With no training
        examples, the model predicts a uniform distribution for every text.
        """
        parameters = fit_on_sample(
            documents.select(id, text),
            labels.select(id, label),
            settings.classes,
            settings.sample,
            lambda sample: _fit_sgd(sample, settings),
        )
        return cls(settings, **parameters)

    def probabilities(self, text: ColumnOrName) -> Column:
        """Return an array of class probabilities. Texts with no words are scored on the bias alone.

        Mean pooling commutes with the output layer, so only the product of the embedding and
        output matrices is broadcast.
        """
        settings, bias = self.settings, self.bias
        bucket_logits = share(np.ascontiguousarray((self.embeddings @ self.output).T))

        def classify(texts: pa.Array) -> pa.Array:
            features = _Features(texts, settings)
            logits = np.column_stack(
                [features.mean_of(values) for values in bucket_logits.value]
            )
            offsets = np.arange(len(texts) + 1) * settings.classes
            return pa.ListArray.from_arrays(offsets, _softmax(logits + bias).ravel())

        return map_texts(text, classify, "array<double>")


def score_quality(
    documents: DataFrame,
    model: SubwordClassifier,
    threshold: float = QUALITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if score >= threshold, else 0).

    Each score depends only on the row's text, so duplicates score the same. No shuffle is needed.
    """
    scored = with_struct_fields(
        documents, struct(model.probabilities(text)[1].alias("score"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


class _Features:
    """Hashed features for a batch of texts. N-grams are extracted once per distinct word."""

    def __init__(self, texts: pa.Array, settings: SubwordSettings):
        words = Words.split(texts)
        self._texts = len(texts)
        self._text_of_token = parent_indices(words.counts)
        self._word_of_token, vocabulary = factorize(words.values)
        word_hashes = hash_values(vocabulary)
        ngram_hashes, ngram_word_ids = _hash_character_ngrams(vocabulary, settings)
        self._subwords = _to_buckets(
            np.concatenate([word_hashes, *ngram_hashes]), settings
        )
        self._word_of_subword = np.concatenate(
            [np.arange(len(vocabulary)), *ngram_word_ids]
        )

        starts = words.window_starts(2)
        left, right = (
            word_hashes[self._word_of_token[starts + offset]] for offset in (0, 1)
        )
        # All repeated-word bigrams share one embedding, so repetition is detected for any word.
        self._pairs = _to_buckets(
            np.where(left == right, 0, combine_hashes(left, right)), settings
        )
        self._text_of_pair = self._text_of_token[starts]
        self._sizes = self._total(None, None)

    def mean_of(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the per-bucket values over each text's features. Texts with no words get zero."""
        totals = self._total(bucket_values[self._subwords], bucket_values[self._pairs])
        return totals / np.maximum(self._sizes, 1)

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets and their relative frequencies across all features."""
        bucket_indices, buckets = factorize(
            np.concatenate([self._subwords, self._pairs])
        )
        subword_counts = np.bincount(self._word_of_token)[self._word_of_subword]
        counts = np.bincount(
            bucket_indices, np.concatenate([subword_counts, np.ones(len(self._pairs))])
        )
        return buckets.to_numpy(), (counts / max(counts.sum(), 1)).astype(np.float32)

    def _total(
        self, subword_values: np.ndarray | None, bigram_values: np.ndarray | None
    ) -> np.ndarray:
        token_totals = np.bincount(self._word_of_subword, subword_values)[
            self._word_of_token
        ]
        subword_totals = np.bincount(self._text_of_token, token_totals, self._texts)
        return subword_totals + np.bincount(
            self._text_of_pair, bigram_values, self._texts
        )


def _hash_character_ngrams(
    words: pa.Array, settings: SubwordSettings
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the n-gram hashes of the space-padded words and their word ids, per n-gram length."""
    data, offsets = get_string_buffers(words)
    pad_positions = np.concatenate([offsets[:-1], offsets[1:]])
    chars = code_points(np.insert(data, pad_positions, ord(" "))).astype(np.uint64)
    word_ids = (np.cumsum(chars == ord(" ")) - 1) // 2
    window_hashes = chars
    hashes = []
    ngram_word_ids = []
    for length in range(1, settings.longest_ngram + 1):
        if length >= settings.shortest_ngram:
            within_word = word_ids[: len(window_hashes)] == word_ids[length - 1 :]
            hashes.append(window_hashes[within_word])
            ngram_word_ids.append(word_ids[length - 1 :][within_word])
        window_hashes = combine_hashes(window_hashes[:-1], chars[length:])
    return hashes, ngram_word_ids


def _to_buckets(hashes: np.ndarray, settings: SubwordSettings) -> np.ndarray:
    return (hashes % np.uint64(settings.buckets)).view(np.int64)


def _fit_sgd(sample: Sample, settings: SubwordSettings) -> Parameters:
    """Minimize cross-entropy with stochastic gradient descent, sampling one document per step.

    Learning rates decay linearly to zero. Embedding updates are divided by the squared norm of the
    document's feature frequencies, so the mean embedding moves equally far for short and long
    documents.
    """

    @lru_cache(maxsize=_EXAMPLE_CACHE_SIZE)
    def get_features(example_idx: int) -> tuple[np.ndarray, np.ndarray]:
        return _Features(sample.texts.slice(example_idx, 1), settings).shares()

    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    shape = (settings.dimensions, settings.classes)
    output = rng.normal(0, settings.dimensions**-0.5, shape).astype(np.float32)
    bias = np.log1p(
        np.bincount(sample.labels, sample.weights, settings.classes), dtype=np.float32
    )
    n_examples = len(sample.labels)
    sampled_indices = (
        rng.choice(n_examples, settings.steps, p=sample.weights / n_examples)
        if n_examples
        else []
    )
    for step, example_idx in enumerate(sampled_indices):
        decay = 1 - step / settings.steps
        buckets, frequencies = get_features(example_idx)
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ output + bias)
        error[sample.labels[example_idx]] -= 1
        if len(buckets):
            step_sizes = (
                settings.embedding_rate
                * decay
                * frequencies
                / (frequencies @ frequencies)
            )
            embeddings[buckets] = vectors - np.outer(step_sizes, output @ error)
        output -= settings.output_rate * decay * np.outer(mean_embedding, error)
        bias -= settings.output_rate * decay * error
    return {"embeddings": embeddings, "output": output, "bias": bias}


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
