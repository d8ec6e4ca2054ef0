"""A small convolutional text classifier in NumPy.

It follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014): word
embeddings, filters of several widths, max pooling over the whole text, and a logistic output.
Pooling keeps each filter's top k activations (k-max pooling, Kalchbrenner et al., 2014), so one
isolated word can count for less than several. A word's embedding is the sum of hashed embeddings
for the word and its prefixes, so that unseen inflections are still recognised.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hoopmart.llm.arrays import (
    to_letter_code_points,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
TOP_K_PER_FILTER = 3
EMBEDDING_DIM = 8
STEM_LENGTHS = (4, 5)
HASH_BITS = 22

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WORDS_PER_CHUNK = 1 << 14
_TRAIN_BATCH_SIZE = 32
_LEARNING_RATE = 0.01
# Fraction of features masked as out-of-vocabulary in each step, since new texts have many of those.
_DROPOUT = 0.05
_ATTRIBUTION_ITERATIONS = 6
# Smoothing pseudocount: the number of negative-class occurrences added to every feature.
_PRIOR_COUNT = 8


def hash_word_features(texts: pa.Array) -> list[np.ndarray]:
    """Return a matrix of hash buckets for each text, with a row per word and a column per feature."""
    letters, offsets = to_letter_code_points(texts)
    is_letter = letters != 0
    starts, ends = (
        (np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1).reshape(-1, 2).T
    )
    lengths = ends - starts
    position_weights = mix64(np.arange(1, 65, dtype=np.uint64))
    weighted = letters[is_letter] * position_weights.take(
        concat_ranges(0, lengths) & 63
    )
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
    word_offsets = lengths_to_offsets(lengths)[:-1]
    spans = [
        lengths,
        *(np.minimum(lengths, stem_length) for stem_length in STEM_LENGTHS),
    ]
    hashes = [
        mix64(sums[word_offsets + span] - sums[word_offsets] + salt)
        for salt, span in enumerate(spans)
    ]
    buckets = (np.stack(hashes, axis=1) >> (64 - HASH_BITS)).astype(np.int32)
    return np.split(buckets, np.searchsorted(starts, offsets[1:-1]))


@dataclass
class TextCnn:
    """Model weights. `buckets[n]` maps to embedding row n + 1, unknown buckets to all-zero row 0."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
    ) -> "TextCnn":
        """Train on the output of `hash_word_features` with Adam, using class-balanced batches.

        If either class has no examples, training is skipped and the model predicts the smoothed
        positive rate for every text.
        """
        rng = np.random.default_rng(seed)
        model = cls._initial(texts, labels, rng)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            model.output[:] = 0
            model.output_bias[:] = np.log(
                (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
            )
            return model
        bucket_to_row = model.row_of_bucket()
        feature_ids = [bucket_to_row[words] for words in texts]
        dense_params = [
            model.filters,
            model.filter_bias,
            model.output,
            model.output_bias,
        ]
        optimisers = [_Adam(weights) for weights in dense_params]
        for _ in range(steps):
            batch = np.concatenate(
                [rng.choice(ids, _TRAIN_BATCH_SIZE // 2) for ids in class_indices]
            )
            masked_ids = [
                feature_ids[i] * (rng.random(feature_ids[i].shape) >= _DROPOUT)
                for i in batch
            ]
            gradients = model._learn_embeddings(masked_ids, labels[batch])
            for optimiser, gradient in zip(optimisers, gradients, strict=True):
                optimiser.step(gradient)
        return model

    def row_of_bucket(self) -> np.ndarray:
        """Build the lookup table from `hash_word_features` buckets to embedding row indices."""
        bucket_to_row = np.zeros(1 << HASH_BITS, np.int32)
        bucket_to_row[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return bucket_to_row

    def probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the positive-class probability of each text, given as embedding row indices."""
        return self._from_peaks(
            np.array([self._peaks(feature_ids)[0] for feature_ids in texts])
        )[1]

    @classmethod
    def _initial(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> "TextCnn":
        """Initialise the model with feature attribution scores as the first embedding dimension.

        Max pooling propagates gradients to only a few words per filter, so random initialisation
        would need many texts to find the predictive words. Features in only one text are dropped.
        """
        doc_frequency = np.zeros(1 << HASH_BITS, np.int32)
        for words in texts:
            doc_frequency[words.ravel()] += 1
        buckets = np.flatnonzero(doc_frequency > 1).astype(np.int32)
        embeddings = rng.normal(0, 0.01, (len(buckets) + 1, EMBEDDING_DIM))
        embeddings[1:, 0] = _compute_feature_attribution(texts, labels)[buckets]
        embeddings[0] = 0
        filters = rng.normal(0, 0.1, _filter_mask().shape)
        filters[:, 0] += 1
        n_filters = len(filters)
        weights = [
            embeddings,
            filters * _filter_mask(),
            np.zeros(n_filters),
            np.full((TOP_K_PER_FILTER, n_filters), 1 / n_filters),
            np.array([-2.0]),
        ]
        return cls(buckets, *(param.astype(np.float32) for param in weights))

    def _peaks(self, feature_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k activations in one text, and their starting word positions."""
        filter_indices = np.arange(len(self.filters))
        top_k = np.full((TOP_K_PER_FILTER, len(filter_indices)), -np.inf, np.float32)
        positions = np.zeros(top_k.shape, int)
        for start in range(0, len(feature_ids), _WORDS_PER_CHUNK):
            chunk = feature_ids[
                start : start + _WORDS_PER_CHUNK + _MAX_FILTER_WIDTH - 1
            ]
            vectors = self.embeddings.take(chunk.T, axis=0).sum(axis=0)
            windows = np.zeros(
                (len(chunk), _MAX_FILTER_WIDTH, EMBEDDING_DIM), np.float32
            )
            for shift in range(min(_MAX_FILTER_WIDTH, len(chunk))):
                windows[: len(chunk) - shift, shift] = vectors[shift:]
            activations = (
                self.filters @ windows.reshape(len(chunk), -1)[:_WORDS_PER_CHUNK].T
            )

            # Append the top k from previous chunks as extra columns to maintain a running top k.
            n_windows = activations.shape[1]
            previous_positions = positions.copy()
            activations = np.hstack([activations, top_k.T])
            for rank in range(TOP_K_PER_FILTER):
                positions[rank] = best = activations.argmax(axis=1)
                top_k[rank], activations[filter_indices, best] = (
                    activations[filter_indices, best],
                    -np.inf,
                )
            retained_positions = previous_positions[
                (positions - n_windows).clip(min=0), filter_indices
            ]
            positions = np.where(
                positions < n_windows, start + positions, retained_positions
            )
        return top_k, positions

    def _from_peaks(self, top_k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(top_k + self.filter_bias, 0)
        logits = (pooled * self.output).sum(axis=(1, 2), dtype=float) + self.output_bias
        return pooled, np.exp(-np.logaddexp(0, -logits))

    def _learn_embeddings(
        self, texts: list[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Update the pooled words' embeddings by SGD, and return the other weights' gradients."""
        batch_top_k, pooled_ids = [], []
        for feature_ids in texts:
            top_k, positions = self._peaks(feature_ids)
            padded = np.concatenate(
                [
                    feature_ids,
                    np.zeros(
                        (_MAX_FILTER_WIDTH, feature_ids.shape[1]), feature_ids.dtype
                    ),
                ]
            )
            batch_top_k.append(top_k)
            pooled_ids.append(
                padded[positions[..., None] + np.arange(_MAX_FILTER_WIDTH)]
            )
        pooled, predictions = self._from_peaks(np.array(batch_top_k))
        grad_logits = (predictions - labels) / len(labels)
        grad_top_k = grad_logits[:, None, None] * self.output * (pooled > 0)

        # Axes: text, top-k rank, filter, word in the window, word feature, embedding dimension.
        window_ids = np.array(pooled_ids)
        windows = self.embeddings[window_ids].sum(axis=4).reshape(*grad_top_k.shape, -1)
        grad_filters = np.einsum("tpf,tpfw->fw", grad_top_k, windows) * _filter_mask()
        grad_words = (grad_top_k[..., None] * self.filters).reshape(
            *window_ids.shape[:4], 1, EMBEDDING_DIM
        )
        np.subtract.at(self.embeddings, window_ids, grad_words.astype(np.float32))
        self.embeddings[0] = 0
        grad_output = np.tensordot(grad_logits, pooled, 1)
        return [
            grad_filters,
            grad_top_k.sum(axis=(0, 1)),
            grad_output,
            grad_logits.sum(keepdims=True),
        ]


def _compute_feature_attribution(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Score each hash bucket's contribution to the positive label, from 0 to 1.

    Each positive text distributes one unit of attribution among its features, in proportion to their
    previous scores. Words that only co-occur with predictive ones quickly converge to zero.
    """
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    positive_texts = []
    for words, label in zip(texts, labels, strict=True):
        features = words[np.unique(words[:, 0], return_index=True)[1]].ravel()
        np.add.at(counts[label], features, np.int32(1))
        if label and len(features):
            positive_texts.append(features)
    attribution = np.zeros(1 << HASH_BITS, np.float32)
    if positive_texts:
        positive_buckets = np.flatnonzero(counts[1])
        bucket_indices = np.concatenate(
            [np.searchsorted(positive_buckets, features) for features in positive_texts]
        )
        text_indices = np.repeat(
            np.arange(len(positive_texts)), list(map(len, positive_texts))
        )
        smoothed_counts = counts[:, positive_buckets].sum(axis=0) + _PRIOR_COUNT
        rates = np.ones(len(positive_buckets))
        for _ in range(_ATTRIBUTION_ITERATIONS):
            shares = (
                rates[bucket_indices]
                / np.bincount(text_indices, rates[bucket_indices])[text_indices]
            )
            rates = np.bincount(bucket_indices, shares) / smoothed_counts
        attribution[positive_buckets] = (rates / rates.max()) ** 0.25
    return attribution


def _filter_mask() -> np.ndarray:
    """Return a mask that zeroes weights beyond each filter's width, as all are padded to the widest."""
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM) < widths[:, None] * EMBEDDING_DIM
    )


class _Adam:
    def __init__(self, weights: np.ndarray) -> None:
        self._weights, self._steps = weights, 0
        self._mean = np.zeros(weights.shape)
        self._square = np.zeros(weights.shape)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        m_hat = self._mean / (1 - 0.9**self._steps)
        v_hat = self._square / (1 - 0.999**self._steps)
        self._weights -= _LEARNING_RATE * m_hat / (np.sqrt(v_hat) + 1e-8)
