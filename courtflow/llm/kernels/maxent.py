"""Numerical kernels for a hashed maximum-entropy language model with a class-factored softmax.

Each word maps to a leaf, and each leaf to a class. The most frequent words get their own leaves; all others
are hashed into shared leaves by suffix. One softmax predicts the class and a second the leaf within it, so
a token needs only two short weight rows per context feature, regardless of vocabulary size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtflow.llm.kernels.arrays import byte_view, segment_positions
from courtflow.llm.kernels.hashing import GOLDEN_GAMMA, hash_values, mix64, read_uint64

# Number of classes, and number of leaves per class.
BRANCHING_FACTOR = 32
NUM_LEAVES = BRANCHING_FACTOR * BRANCHING_FACTOR
NUM_COMMON_WORDS = NUM_LEAVES // 2

_SUFFIX_BYTES = 3
_BATCH_TOKENS = 2048
# Logits are clipped to this magnitude to prevent overflow in exp.
_MAX_LOGIT = 30
# A row's step size decays with the inverse square root of its update count plus this offset.
_WARMUP_UPDATES = 8


class TokenFeatures(NamedTuple):
    """Each token's leaf and hashed context features, with one row per feature and one column per token."""

    leaves: np.ndarray
    features: np.ndarray


def assign_leaves(words: pa.BinaryArray, common_words: pa.BinaryArray) -> np.ndarray:
    """Map each word to a leaf using its index in ``common_words``, falling back to a hash of its suffix."""
    data, offsets = byte_view(words)
    lengths = np.minimum(np.diff(offsets), _SUFFIX_BYTES)
    suffix_buckets = mix64(read_uint64(data, offsets[1:] - lengths, lengths)).view(
        np.int64
    ) & (NUM_COMMON_WORDS - 1)
    ranks = pc.index_in(words, common_words).fill_null(-1).to_numpy()
    return np.where(ranks >= 0, ranks, NUM_COMMON_WORDS + suffix_buckets)


def featurize_words(
    words: pa.BinaryArray, offsets: np.ndarray, common_words: pa.BinaryArray
) -> TokenFeatures:
    return build_context_features(
        hash_values(words), assign_leaves(words, common_words), offsets
    )


def build_context_features(
    hashes: np.ndarray, leaves: np.ndarray, offsets: np.ndarray
) -> TokenFeatures:
    """Build each token's word bigram, word trigram, leaf bigram and leaf skip-bigram features."""
    positions = segment_positions(np.diff(offsets))

    def lag(values: np.ndarray, distance: int) -> np.ndarray:
        return np.where(positions >= distance, np.roll(values, distance), 0)

    prev_word = lag(hashes, 1)
    leaf_codes = (leaves + 1).view(np.uint64)
    contexts = (
        prev_word,
        prev_word * GOLDEN_GAMMA + lag(hashes, 2),
        lag(leaf_codes, 1),
        lag(leaf_codes, 2),
    )
    features = [
        (mix64(context, seed) >> 33).astype(np.int32)
        for seed, context in enumerate(contexts)
    ]
    return TokenFeatures(leaves, np.array(features))


class HierarchicalSoftmax:
    """A two-level softmax with fixed unigram biases derived from ``leaf_mass`` and a hashed weight table."""

    def __init__(self, leaf_mass: np.ndarray, weights: np.ndarray):
        mass_by_class = leaf_mass.reshape(BRANCHING_FACTOR, BRANCHING_FACTOR)
        class_mass = mass_by_class.sum(axis=1)
        self._class_prior = (class_mass / class_mass.sum()).astype(np.float32)
        self._leaf_priors = (mass_by_class / np.maximum(class_mass, 1)[:, None]).astype(
            np.float32
        )
        self.weights = weights

    def log_probabilities(self, tokens: TokenFeatures) -> np.ndarray:
        """Return the natural log probability of each token's leaf given its context."""
        log_probs = np.zeros(len(tokens.leaves))
        ones = np.ones(BRANCHING_FACTOR, np.float32)
        for start in range(0, len(log_probs), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            for _, scores, targets in self._levels(
                tokens.leaves[batch], tokens.features[:, batch]
            ):
                log_probs[batch] += np.log(
                    scores[np.arange(len(scores)), targets].astype(float)
                    / (scores @ ones)
                )
        return log_probs

    def learn(
        self,
        tokens: TokenFeatures,
        update_counts: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one epoch of stochastic gradient ascent, incrementing the per-row ``update_counts`` in place.

        The gradient is the observed outcome minus the expected one. A sample from the model is an unbiased
        estimate of the expectation, so each feature updates two weights instead of its whole row.
        """
        order = rng.permutation(len(tokens.leaves))
        flat_weights = self.weights.reshape(-1)
        cumsum_matrix = np.tril(
            np.ones((BRANCHING_FACTOR, BRANCHING_FACTOR), np.float32)
        )
        for start in range(0, len(order), _BATCH_TOKENS):
            batch = order[start : start + _BATCH_TOKENS]
            for rows, scores, targets in self._levels(
                tokens.leaves.take(batch), tokens.features.take(batch, axis=1)
            ):
                cumulative = cumsum_matrix @ scores.T
                samples = (
                    cumulative[:-1]
                    < cumulative[-1] * rng.random(len(batch), np.float32)
                ).sum(axis=0, dtype=np.int8)
                np.add.at(update_counts, rows.ravel(), np.float32(1))
                step_sizes = learning_rate / np.sqrt(
                    update_counts.take(rows.ravel()) + _WARMUP_UPDATES
                )
                np.add.at(
                    flat_weights,
                    (rows * BRANCHING_FACTOR + targets).ravel(),
                    step_sizes,
                )
                np.subtract.at(
                    flat_weights,
                    (rows * BRANCHING_FACTOR + samples).ravel(),
                    step_sizes,
                )

    def _levels(self, leaves: np.ndarray, features: np.ndarray):
        """Yield the active weight rows, unnormalised probabilities and targets for the class, then leaf, level."""
        classes = leaves // BRANCHING_FACTOR
        for prior, row_offset, targets in (
            (self._class_prior, 0, classes),
            (
                self._leaf_priors.take(classes, axis=0),
                classes + 1,
                leaves - classes * BRANCHING_FACTOR,
            ),
        ):
            rows = (features.astype(np.int64) + row_offset) & (len(self.weights) - 1)
            logits = self.weights.take(rows[0], axis=0)
            for feature_rows in rows[1:]:
                logits += self.weights.take(feature_rows, axis=0)
            scores = np.exp(
                np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
            )
            scores *= prior
            yield rows, scores, targets
