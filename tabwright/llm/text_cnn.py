"""A convolutional text classifier (Kim, 2014) in NumPy.

Each word vector is the sum of hashed embeddings of the word and its prefixes, so no vocabulary is
needed and inflected forms share parameters. Filters of several widths are convolved over the
vectors, followed by k-max pooling and a logistic output layer.
"""

import math
import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from tabwright.runtime import SEED

NUM_BUCKETS = 1 << 19
EMBEDDING_DIM = 8
PREFIX_LENGTHS = (4, 5)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH, FREE_FILTERS_PER_WIDTH = 8, 2
POOLING_TOP_K = 3
LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.05

_SUBWORD_LENGTHS = np.array([sys.maxsize, *PREFIX_LENGTHS])
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOWS_AT_ONCE = 8192
_TEXT_CHUNK = re.compile(r"(?s).{1,100000}\w*")

# Any odd number is invertible modulo 2**64; this one is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)

# All filters are padded to the maximum width; this mask selects the non-padding weights.
_TAPS = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None] * EMBEDDING_DIM
_TAPS = np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM) < _TAPS


@cache
def _build_word_char_mask() -> np.ndarray:
    return np.strings.isalnum(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _hash_all_words(text: str) -> np.ndarray:
    """Map words and their prefixes to buckets with a vectorized polynomial hash of code points.

    Each hash is the difference of two prefix sums, divided by the base's power at the word's start.
    """
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    in_word = _build_word_char_mask().take(code_points)
    offsets, word_ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    sums = (code_points * _powers(_HASH_BASE, len(code_points))).cumsum()
    ends = offsets + np.minimum(word_ends - offsets, _SUBWORD_LENGTHS[:, None])
    hashes = (sums.take(ends) - sums.take(offsets)) * _powers(
        _INVERSE_HASH_BASE, len(code_points)
    )[offsets]
    hashes += np.arange(len(_SUBWORD_LENGTHS), dtype=np.uint64)[:, None]
    mixed = (hashes ^ hashes >> 32) * np.uint64(_HASH_BASE) >> 32
    return (mixed & NUM_BUCKETS - 1).astype(np.int32).T


def hash_words_to_buckets(text: str) -> np.ndarray:
    """Return one row of embedding bucket indices per alphanumeric word, ignoring case."""
    return np.concatenate(
        list(map(_hash_all_words, _TEXT_CHUNK.findall(text.casefold()) or [""]))
    )


@dataclass
class TextCnn:
    """A text CNN whose weights take about 17 MB regardless of the training data."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: float

    def score(self, text: str) -> float:
        """Return the probability of class 1. Long texts are pooled in chunks, not truncated."""
        words = hash_words_to_buckets(text)
        top_k = np.empty((len(self.filters), 0), np.float32)
        for start in range(0, max(len(words), 1), _WINDOWS_AT_ONCE):
            windows = self._windows(words, start, _WINDOWS_AT_ONCE)
            responses = np.hstack([top_k, self.filters @ windows.T])
            top_k = np.partition(responses, -POOLING_TOP_K, axis=1)[:, -POOLING_TOP_K:]
        return self._probability(
            np.maximum(top_k + self.filter_bias[:, None], 0).mean(axis=1)
        )

    def learn(self, words: np.ndarray, label: int, pace: float) -> None:
        """Run one SGD step on a single example's log loss, scaling learning rates by ``pace``."""
        lr = pace * LEARNING_RATE
        embedding_lr = pace * EMBEDDING_LEARNING_RATE
        windows = self._windows(words, 0, len(words) + POOLING_TOP_K)
        responses = self.filters @ windows.T
        top_indices = np.argpartition(responses, -POOLING_TOP_K, axis=1)[
            :, -POOLING_TOP_K:
        ]
        activations = np.maximum(
            np.take_along_axis(responses, top_indices, 1) + self.filter_bias[:, None], 0
        )
        pooled = activations.mean(axis=1)
        error = self._probability(pooled) - label
        # The gradient flows only to the windows selected by k-max pooling.
        grads = (error / POOLING_TOP_K * self.output[:, None] * (activations > 0))[
            ..., None
        ]
        positions = (top_indices[..., None] + np.arange(_MAX_FILTER_WIDTH)).ravel()
        word_grads = (grads * self.filters[:, None]).reshape(-1, 1, EMBEDDING_DIM)
        in_bounds = positions < len(words)
        np.subtract.at(
            self.embeddings,
            words[positions[in_bounds]],
            embedding_lr * word_grads[in_bounds],
        )
        self.filters -= lr * (grads * windows[top_indices]).sum(axis=1) * _TAPS
        self.filter_bias -= lr * grads.sum(axis=(1, 2))
        self.output -= lr * error * pooled
        self.output_bias -= lr * error

    def _windows(self, words: np.ndarray, start: int, size: int) -> np.ndarray:
        """Return sliding windows of concatenated word vectors, zero-padded after the last word."""
        size = min(size, max(len(words), POOLING_TOP_K) - start)
        words = words[start : start + size + _MAX_FILTER_WIDTH - 1]
        vectors = np.zeros((size + _MAX_FILTER_WIDTH - 1, EMBEDDING_DIM), np.float32)
        for buckets in words.T:
            vectors[: len(words)] += self.embeddings.take(buckets, axis=0)
        return np.hstack(
            [vectors[shift : shift + size] for shift in range(_MAX_FILTER_WIDTH)]
        )

    def _probability(self, pooled: np.ndarray) -> float:
        return 0.5 + 0.5 * float(
            np.tanh((float(pooled @ self.output) + self.output_bias) / 2)
        )


def _compute_log_ratios(examples: Sequence[tuple[np.ndarray, int]]) -> np.ndarray:
    """Return each bucket's log frequency ratio of class 1 to class 0, zeroing values <= 1."""
    counts = np.zeros((2, NUM_BUCKETS), np.float32)
    for words, label in examples:
        buckets, term_counts = np.unique(words, return_counts=True)
        # Dampen and cap term frequency so that a single text cannot dominate a word's ratio.
        counts[label, buckets] += np.minimum(np.sqrt(term_counts), 3)
    totals = counts.sum(axis=1, keepdims=True) + 1
    # Larger samples need more smoothing, as more rare words correlate with a class by chance.
    smoothing = 0.6 * (len(examples) + 1) ** 0.5
    frequencies = counts / totals + smoothing / totals.sum()
    log_ratios = np.log(frequencies[1] / frequencies[0])
    return np.where(log_ratios > 1, log_ratios, 0)


def _initialize_model(
    examples: Sequence[tuple[np.ndarray, int]], rng: np.random.Generator
) -> TextCnn:
    """Initialize a model so that most filters respond to words associated with class 1.

    With random weights, max pooling would select arbitrary words in long texts and overfit to them.
    To avoid this, one embedding dimension is initialized with each bucket's naive Bayes log ratio
    (Li et al., 2017). The remaining (free) filters start with random weights and a positive bias,
    and learn patterns that individual words do not capture.
    """
    embeddings = np.zeros((NUM_BUCKETS, EMBEDDING_DIM), np.float32)
    embeddings[:, 0] = _compute_log_ratios(examples) / len(_SUBWORD_LENGTHS)
    bayes_filters = rng.normal(0, 0.1, _TAPS.shape)
    bayes_filters[:, ::EMBEDDING_DIM] += np.sqrt(
        EMBEDDING_DIM / _TAPS.sum(axis=1, keepdims=True)
    )
    free_filters = rng.normal(0, 0.3, _TAPS.shape)
    free_filters[:, ::EMBEDDING_DIM] = 0
    filter_index = np.arange(len(_TAPS)) % FILTERS_PER_WIDTH
    is_free = filter_index < FREE_FILTERS_PER_WIDTH
    return TextCnn(
        embeddings,
        filters=np.float32(
            np.where(is_free[:, None], free_filters, bayes_filters) * _TAPS
        ),
        filter_bias=np.float32(np.where(is_free, 0.1, -1)),
        output=np.float32(np.where(is_free, 0.3 * (-1) ** filter_index, 0.4)),
        output_bias=-3.0,
    )


def train(
    examples: Sequence[tuple[np.ndarray, int]], steps: int = 12_000, seed: int = SEED
) -> TextCnn:
    """Fit a model to ``(word_buckets, label)`` pairs, sampling from each class alternately."""
    rng = np.random.default_rng(seed)
    by_class = [
        [words for words, label in examples if label == target] for target in (0, 1)
    ]
    if not all(by_class):
        return _initialize_model([], rng)
    model = _initialize_model(examples, rng)
    for step in range(steps):
        texts = by_class[label := step % 2]
        model.learn(texts[rng.integers(len(texts))], label, pace=1 - step / steps)
    # Balanced sampling overstates the odds of the minority class. Apply only half of the prior
    # correction, because unseen class 1 texts score lower than the training examples.
    model.output_bias += math.log(len(by_class[1]) / len(by_class[0])) / 2
    return model
