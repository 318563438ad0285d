"""Binary quantization of randomly rotated vectors, with unbiased cosine estimates (Gao and Long, 2024).

A unit vector is zero-padded and rotated, and the sign bits of the result form its code. The code also
represents a unit vector, whose cosine similarity to the original is stored as the correction ``factor``.
The code's inner product with another vector, divided by that factor, estimates the true cosine similarity.
"""

import math
from typing import NamedTuple

import numpy as np

_ROUNDING_LEVELS = 127


class QuantizedVectors(NamedTuple):
    """Encoded vectors. For the query side of an estimate, each is stochastically ``rounded`` to multiples of ``step``."""

    signs: np.ndarray
    factor: np.ndarray
    rounded: np.ndarray
    step: np.ndarray


class Quantizer:
    """Encodes vectors to find pairs with a cosine similarity of at least ``threshold``.

    Each code is split into LSH bands of ``band_bits`` bits, and only vectors that match on a whole band
    need an estimate. Bands and confidence bounds are sized for a combined false negative rate of about
    ``miss_probability`` for pairs exactly at the threshold, and a much lower one for more similar pairs.
    """

    def __init__(
        self, threshold: float, miss_probability: float, band_bits: int, seed: int
    ) -> None:
        if not (0 < threshold < 1 and 0 < miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )
        collision_probability = (1 - math.acos(threshold) / math.pi) ** band_bits
        self.bands = math.ceil(
            math.log(miss_probability / 2) / math.log1p(-collision_probability)
        )
        self.threshold = threshold
        self._band_bits = band_bits
        self._seed = seed
        self._deviations = math.sqrt(2 * math.log(4 / miss_probability))
        self._rotation = np.empty((0, 0))

    def encode(self, unit_vectors: np.ndarray) -> QuantizedVectors:
        """Encode the rows of a matrix of unit vectors."""
        rotated = unit_vectors @ self._rotation_for(unit_vectors.shape[1])
        factor = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        step = np.abs(unit_vectors).max(axis=1) / _ROUNDING_LEVELS
        noise = np.random.default_rng([self._seed, 1]).random(unit_vectors.shape[1])
        rounded = np.floor(unit_vectors / step[:, None] + noise).clip(
            -_ROUNDING_LEVELS, _ROUNDING_LEVELS
        )
        return QuantizedVectors(
            np.packbits(rotated > 0, axis=1), factor, rounded.astype(np.int8), step
        )

    def band_values(self, codes: QuantizedVectors) -> np.ndarray:
        """Return each code's bands as integers."""
        bits = np.unpackbits(codes.signs, axis=1, count=self.bands * self._band_bits)
        values = np.zeros((len(bits), self.bands), np.int32)
        for bit_offset in range(self._band_bits):
            values = values << 1 | bits[:, bit_offset :: self._band_bits]
        return values

    def estimators(self, codes: QuantizedVectors) -> np.ndarray:
        """Return one vector per code whose inner product with another unit vector estimates their cosine similarity."""
        rotation = self._rotation_for(codes.rounded.shape[1]).astype(np.float32)
        signs = np.unpackbits(codes.signs, axis=1).astype(np.float32) * 2 - 1
        return (
            signs
            @ rotation.T
            / (math.sqrt(signs.shape[1]) * codes.factor[:, None]).astype(np.float32)
        )

    def may_reach_threshold(
        self, codes: QuantizedVectors, estimators: np.ndarray, left: slice, right: slice
    ) -> np.ndarray:
        """Return a mask of the ``left`` and ``right`` pairs whose estimate plus error bound reaches the threshold.

        A code's quantization error applies only to the other vector's component orthogonal to the encoded
        vector, which is small for similar pairs. The rounding error is bounded by Hoeffding's inequality.
        """
        factor = codes.factor[left, None]
        step = codes.step[right]
        num_bits = 8 * codes.signs.shape[1]
        estimates = estimators[left] @ (codes.rounded[right].T * step).astype(
            np.float32
        )
        code_error = np.sqrt(
            (1 - self.threshold**2) * np.maximum(1 - factor**2, 0) / (num_bits - 1)
        )
        error_bound = self._deviations * (code_error + step.max(initial=0) / 2) / factor
        return estimates >= (self.threshold - error_bound).astype(np.float32)

    def _rotation_for(self, dimensions: int) -> np.ndarray:
        """Return a uniformly random rotation matrix, omitting the rows that would multiply the zero padding."""
        if len(self._rotation) != dimensions:
            num_bits = 8 * math.ceil(max(dimensions, self.bands * self._band_bits) / 8)
            q, r = np.linalg.qr(
                np.random.default_rng([self._seed, 0]).standard_normal(
                    (num_bits, dimensions)
                )
            )
            self._rotation = (q * np.sign(r.diagonal())).T
        return self._rotation


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their L2 norms, scaled by powers of two to avoid overflow when squaring."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)
