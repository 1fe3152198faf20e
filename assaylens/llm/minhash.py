"""Shingling, MinHash signatures, and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search", 2012).
"""

import hashlib
import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from assaylens.llm.arrays import mix64, window_hashes
from assaylens.llm.texts import TextBatch, per_text

_VALUE_TYPE = np.dtype("<u2")
_SHINGLES_PER_BATCH = 512
_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "set_hash": pa.binary(), "signature": pa.binary()}
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    `threshold`. The false negative rate at the threshold is at most `miss_probability`, split
    evenly between banding and pruning, and it drops sharply for more similar pairs.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_size: int = 5
    batch_size: int = 30

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1"
            )

    @cached_property
    def n_bands(self) -> int:
        """The number of LSH bands needed to keep banding within its false negative budget."""
        band_mismatch_prob = 1 - self.threshold**self.band_size
        return math.ceil(math.log(self.miss_probability / 2, band_mismatch_prob))

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_size

    @cached_property
    def fewest_matches(self) -> dict[int, int]:
        """The minimum matches a pair needs to survive pruning, by number of values compared so far.

        Under a uniform prior, m matches in n values give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above the threshold t is the probability of at most m successes in n + 1
        trials with success rate t, and a pair is pruned once that falls below a bound. A pair with
        similarity t is then pruned with probability at most bound / (1 - t) per batch, whether or
        not the prior fits the data.
        """
        t = self.threshold
        batch_ends = [*range(self.batch_size, self.n_hashes, self.batch_size)]
        bound = self.miss_probability / 2 * (1 - t) / (len(batch_ends) + 1)

        def binomial_pmf(m: int, trials: int) -> float:
            log_powers = m * math.log(t) + (trials - m) * math.log(1 - t)
            return math.exp(math.log(math.comb(trials, m)) + log_powers)

        def compute_min_matches(n: int) -> int:
            posteriors = itertools.accumulate(
                binomial_pmf(m, n + 1) for m in range(n + 1)
            )
            return sum(posterior < bound for posterior in posteriors)

        return {n: compute_min_matches(n) for n in [*batch_ends, self.n_hashes]}

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def reached[T](self, count: T, total: T) -> T:
        """Check whether `count / total` meets the threshold, for integers, arrays or columns."""
        numerator, denominator = self._ratio
        return count * denominator >= total * numerator

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct, ASCII-lowercased shingles.

        A text with fewer than `shingle_words` words has one shingle. A text without words has none.
        """
        words, hashes = TextBatch(texts, lower_ascii=True).hashed_words()
        padding = self.shingle_words - 1
        windows = window_hashes(
            np.insert(hashes, words.bounds[1:].repeat(padding), 0), padding + 1
        )
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        sizes = np.maximum(words.counts - padding, words.counts > 0)
        sets = []
        for start, size in zip(starts.tolist(), sizes.tolist()):
            sorted_hashes = np.sort(windows[start : start + size])
            is_first = np.ones(size, bool)
            is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
            sets.append(sorted_hashes[is_first])
        return sets

    def shingles(self, text: Column | str) -> Column:
        """Return each text's shingle hashes from `shingle_sets` as an array column."""

        def shingle_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [shingles.view(np.int64) for shingles in self.shingle_sets(texts)]
            )

        return per_text(shingle_batch, text, "array<long>")

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of `n_shingles`, the shingle set's 128-bit `set_hash` and `signature`."""
        multipliers = mix64(np.arange(self.n_hashes)).astype(np.uint32) | 1

        def build_sketch(shingles: np.ndarray) -> tuple[int, bytes, bytes]:
            min_hashes = np.full(self.n_hashes, 2**32 - 1, np.uint32)
            shingle_vector = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(shingle_vector), _SHINGLES_PER_BATCH):
                permuted = (
                    shingle_vector[start : start + _SHINGLES_PER_BATCH] * multipliers
                )
                np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
            # Truncating the values can only add matches, so it never causes false negatives.
            signature = mix64(min_hashes).astype(_VALUE_TYPE).tobytes()
            return (
                len(shingles),
                hashlib.blake2b(shingles, digest_size=16).digest(),
                signature,
            )

        def sketch_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [*map(build_sketch, self.shingle_sets(texts))], _SKETCH_TYPE
            )

        return per_text(
            sketch_batch, text, "n_shingles long, set_hash binary, signature binary"
        )

    def buckets(self, signature_col: str) -> Column:
        """Return an array column with the signature's LSH bucket for each band."""
        width = self.band_size * _VALUE_TYPE.itemsize
        bands = [
            substring(signature_col, i * width + 1, width) for i in range(self.n_bands)
        ]
        return array(*(xxhash64(lit(i), band) for i, band in enumerate(bands)))

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Decode binary signatures into a matrix with one row per signature."""
        values = np.frombuffer(b"".join(signatures.to_pylist()), _VALUE_TYPE)
        return values.reshape(-1, self.n_hashes)

    def plausible(
        self, pairs: np.ndarray, sizes: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        """Return the candidate pairs that pass the set size filter and signature pruning.

        Each column of `pairs` holds the two row indices of one pair.
        """
        pairs = pairs[
            :, self.reached(sizes[pairs].min(axis=0), sizes[pairs].max(axis=0))
        ]
        matches = np.zeros(pairs.shape[1], np.int64)
        start = 0
        for end, min_matches in self.fewest_matches.items():
            left, right = matrix[pairs, start:end]
            matches += np.count_nonzero(left == right, axis=1)
            is_candidate = matches >= min_matches
            pairs = pairs[:, is_candidate]
            matches = matches[is_candidate]
            start = end
        return pairs

    def first_shared_band(self, pairs: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Return the index of the first band in which each pair's signatures match."""
        left, right = matrix[pairs]
        return (
            (left == right)
            .reshape(-1, self.n_bands, self.band_size)
            .all(axis=2)
            .argmax(axis=1)
        )

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two non-empty shingle sets meet the threshold by exact Jaccard similarity."""
        n_common = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return self.reached(n_common, len(left) + len(right) - n_common)
