"""NumPy implementation of a hashed maximum-entropy model with a class-based hierarchical softmax.

A word's probability is factored as P(class) * P(word | class) (Goodman, 2001). Classes are split
recursively until no softmax has more than ``NUM_OUTCOMES`` outcomes, so each token needs a few small
softmaxes instead of one over the full vocabulary. Each (context feature, class) pair is hashed to
one row of weights (Mikolov et al., 2011), which keeps the model size fixed.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from edgetally.llm.arrays import offsets_to_row_indices

NUM_OUTCOMES = 16

_BATCH_TOKENS = 4096
_LOGIT_LIMIT = 20

# Multiplying by these matrices is several times faster than summing along such short rows.
_SUM_MATRIX = np.ones((NUM_OUTCOMES, NUM_OUTCOMES), np.float32)
_CUMSUM_MATRIX = np.triu(_SUM_MATRIX)

# Fibonacci hashing multiplier: the odd integer closest to 2**64 divided by the golden ratio.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Features(NamedTuple):
    """Context features for predicting a word's class and the word within that class. Neither may be empty.

    Each feature is a tuple of distances to preceding tokens: ``(1,)`` is a bigram,
    ``(1, 2)`` a trigram, and ``(2,)`` a bigram that skips one token.
    """

    of_class: Sequence[tuple[int, ...]]
    of_word: Sequence[tuple[int, ...]]


class WordClasses(NamedTuple):
    """A class hierarchy over word ids. Class 0 is the root, and its outcomes are the top-level classes.

    A slot is the flat index ``class_id * NUM_OUTCOMES + outcome``. ``shares`` holds each slot's
    fraction of its class's probability mass.
    """

    main_classes: np.ndarray
    word_slots: np.ndarray
    class_slots: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, masses: np.ndarray) -> "WordClasses":
        """Recursively split the vocabulary into contiguous classes of roughly equal probability mass."""
        cum_mass = np.concatenate([[0], np.cumsum(masses)])
        midpoints = cum_mass[:-1] + masses / 2
        quantiles = np.arange(1, NUM_OUTCOMES) / NUM_OUTCOMES

        def find_splits(low: int, high: int) -> list[int]:
            if high - low <= NUM_OUTCOMES:
                return list(range(low, high + 1))
            inner_splits = np.searchsorted(
                midpoints, cum_mass[low] + (cum_mass[high] - cum_mass[low]) * quantiles
            )
            return sorted({low, *inner_splits.clip(low + 1, high - 1).tolist(), high})

        word_slots = np.empty(len(masses), np.int32)
        class_slots = [-1]
        spans = [(0, len(masses))]
        shares = []
        for class_id, (low, high) in enumerate(spans):
            splits = find_splits(low, high)
            shares.append(np.zeros(NUM_OUTCOMES, np.float32))
            shares[-1][: len(splits) - 1] = np.diff(cum_mass[splits]) / (
                cum_mass[high] - cum_mass[low]
            )
            for slot, (start, stop) in enumerate(
                pairwise(splits), class_id * NUM_OUTCOMES
            ):
                if stop - start == 1:
                    word_slots[start] = slot
                else:
                    class_slots.append(slot)
                    spans.append((start, stop))
        main_classes = offsets_to_row_indices(find_splits(0, len(masses))).astype(
            np.uint8
        )
        return cls(
            main_classes, word_slots, np.array(class_slots, np.int32), np.array(shares)
        )

    def inner_choices(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token position and slot of every branch on the path from a top-level class to each word."""
        positions = np.arange(len(word_ids))
        slots = self.word_slots.take(word_ids)
        levels = []
        while len(slots):
            non_root_indices = np.flatnonzero(slots >= NUM_OUTCOMES)
            positions = positions.take(non_root_indices)
            slots = slots.take(non_root_indices)
            levels.append([positions, slots])
            slots = self.class_slots.take(slots // NUM_OUTCOMES)
        return tuple(map(np.concatenate, zip(*levels)))


class _SoftmaxBatch(NamedTuple):
    """A batch of softmaxes, each with its token position, weight row per feature, target slot and probabilities."""

    tokens: np.ndarray
    rows: np.ndarray
    slots: np.ndarray
    probabilities: np.ndarray


class ClassSoftmax(NamedTuple):
    """A hierarchical softmax model that reduces to the unigram distribution when all weights are zero.

    ``squares`` is the AdaGrad accumulator: each row's sum of squared gradients, used to scale down its step size.
    """

    classes: WordClasses
    features: Features
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(
        cls, masses: np.ndarray, features: Features, hash_bits: int
    ) -> "ClassSoftmax":
        """Initialize a unigram model from per-word probability masses, with ``2 ** hash_bits`` weight rows."""
        num_rows = 2**hash_bits
        return cls(
            WordClasses.of(masses),
            features,
            np.zeros((num_rows, NUM_OUTCOMES), np.float32),
            np.ones(num_rows),
        )

    def copy(self) -> "ClassSoftmax":
        """Return a copy that can be trained without modifying this model."""
        # An unpickled array has its own dtype instance, which makes ``np.add.at`` 15x slower.
        return self._replace(
            weights=self.weights.astype(np.float32),
            squares=self.squares.astype(np.float64),
        )

    def gains(self, word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each text's log10 likelihood ratio against the unigram model. Texts must have at least one token."""
        log_ratios = np.zeros(len(word_ids))
        for batch in self._predict(word_ids, self._contexts(word_ids, bounds)):
            probs = batch.probabilities.take(
                np.arange(len(batch.slots)) * NUM_OUTCOMES + batch.slots % NUM_OUTCOMES
            )
            ratios = probs / self.classes.shares.take(batch.slots)
            np.add.at(log_ratios, batch.tokens, np.log10(ratios).astype(np.float64))
        return np.add.reduceat(log_ratios, bounds[:-1])

    def learn(
        self,
        word_ids: np.ndarray,
        bounds: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad epoch over the tokens in shuffled mini-batches, updating the model in place.

        The softmax gradient is the target outcome minus the expected outcome. Sampling one outcome gives an
        unbiased estimate of the expectation, so each step updates two weights per row instead of all of them.
        """
        weights = self.weights.reshape(-1)
        order = rng.permutation(len(word_ids))
        for batch in self._predict(
            word_ids.take(order), self._contexts(word_ids, bounds).take(order, axis=1)
        ):
            targets = batch.slots % NUM_OUTCOMES
            uniform_draws = rng.random((len(batch.slots), 1), np.float32)
            samples = (batch.probabilities @ _CUMSUM_MATRIX > uniform_draws).argmax(
                axis=1
            )
            np.add.at(
                self.squares,
                batch.rows.ravel(),
                np.tile(2.0 * (samples != targets), len(batch.rows)),
            )
            step_sizes = learning_rate / np.sqrt(
                self.squares.take(batch.rows.ravel()), dtype=np.float32
            )
            np.add.at(
                weights, (batch.rows * NUM_OUTCOMES + targets).ravel(), step_sizes
            )
            np.subtract.at(
                weights, (batch.rows * NUM_OUTCOMES + samples).ravel(), step_sizes
            )

    def _predict(
        self, word_ids: np.ndarray, contexts: np.ndarray
    ) -> Iterator[_SoftmaxBatch]:
        """For each token batch, yield the top-level class softmaxes followed by the within-class softmaxes."""
        class_contexts, word_contexts = np.split(
            contexts, [len(self.features.of_class)]
        )
        for start in range(0, len(word_ids), _BATCH_TOKENS):
            batch = word_ids[start : start + _BATCH_TOKENS]
            yield self._softmaxes(
                class_contexts,
                start + np.arange(len(batch)),
                self.classes.main_classes.take(batch),
            )
            positions, slots = self.classes.inner_choices(batch)
            yield self._softmaxes(word_contexts, start + positions, slots)

    def _softmaxes(
        self, contexts: np.ndarray, positions: np.ndarray, slots: np.ndarray
    ) -> _SoftmaxBatch:
        class_ids = slots.astype(np.int64) // NUM_OUTCOMES
        rows = (contexts.take(positions, axis=1) + class_ids) & (len(self.weights) - 1)
        scores = self.weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            scores += self.weights.take(feature_rows, axis=0)
        np.exp(scores.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=scores), out=scores)
        scores *= self.classes.shares.take(class_ids, axis=0)
        scores /= scores @ _SUM_MATRIX
        return _SoftmaxBatch(positions, rows, slots, scores)

    def _contexts(self, word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a context hash per feature and token. Positions before the start of a text use a padding id."""
        features = [*self.features.of_class, *self.features.of_word]
        lagged_ids = [(word_ids + 1).astype(np.uint64)]
        for _ in range(max(map(max, features))):
            lagged_ids.append(np.roll(lagged_ids[-1], 1))
            lagged_ids[-1][bounds[:-1]] = 0
        contexts = np.empty((len(features), len(word_ids)), np.uint32)
        for feature_index, distances in enumerate(features):
            hashes = np.uint64(feature_index << 32)
            for distance in distances:
                hashes = (hashes ^ lagged_ids[distance]) * _HASH_FACTOR
            contexts[feature_index] = hashes >> np.uint64(32)
        return contexts
