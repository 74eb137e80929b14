"""MinHash signatures of word shingles, with sequential Bayesian pruning (Satuluri and Parthasarathy 2012)."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    mix64,
    counts_to_offsets,
    find_runs,
)
from tillhouse.llm.words import LOWERCASE_WHITESPACE_TABLE, Words, gram_hashes

HASH_BYTES = 2


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and MinHash LSH search for near-duplicate texts.

    Texts are similar if the Jaccard similarity of their shingle sets is at least ``threshold``. A pair exactly at the
    threshold shares no band with probability ``band_miss_probability`` (one in a million by default), and is pruned
    with probability at most about ``miss_probability`` per batch of hashes. Both fall steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    hashes: int = 256
    band_size: int = 5
    batch_size: int = 32
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if self.hashes % self.batch_size or not 1 <= self.band_size <= self.hashes:
            raise ValueError(
                "hashes must be a multiple of batch_size and hold at least one band"
            )

    @property
    def bands(self) -> int:
        return self.hashes // self.band_size

    @property
    def band_miss_probability(self) -> float:
        return (1 - self.threshold**self.band_size) ** self.bands

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def fewest_matches(self) -> list[int]:
        """Minimum cumulative matches after each batch to keep P(similar) at or above ``miss_probability``.

        With a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1) posterior. Its mass
        above the threshold t is the probability of at most m successes in n + 1 trials with success probability t.
        """
        t, bounds = self.threshold, []
        for n in range(self.batch_size, self.hashes + 1, self.batch_size):
            m = np.arange(1, n)
            log_pmf = np.cumsum(
                [(n + 1) * np.log1p(-t), *np.log((n + 2 - m) / m * t / (1 - t))]
            )
            bounds.append(int(np.sum(np.exp(log_pmf).cumsum() < self.miss_probability)))
        return bounds

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes in ascending order."""
        words = Words.split(texts, LOWERCASE_WHITESPACE_TABLE)
        # Pad texts that have words but are shorter than a shingle, so they produce exactly one.
        padding = np.maximum(self.shingle_words - words.counts, 0) * (words.counts > 0)
        hashes = gram_hashes(
            np.insert(words.hashes, words.offsets[1:].repeat(padding), 0),
            self.shingle_words,
        )
        lengths = words.counts + padding
        counts = np.maximum(lengths - self.shingle_words + 1, 0)
        shingles_per_text = (
            np.sort(hashes[start : start + count])
            for start, count in zip(counts_to_offsets(lengths), counts)
        )
        return [shingles[find_runs(shingles)[0]] for shingles in shingles_per_text]

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's ``set_id`` (a 128-bit digest of its shingle set), ``size`` and ``signature``."""
        shingle_sets = self.hashed_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        starts = counts_to_offsets(sizes[sizes > 0])[:-1]
        factors = (
            mix64(
                np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        minima = np.zeros((len(shingle_sets), self.hashes), np.uint32)
        minima[sizes > 0] = np.stack(
            [np.minimum.reduceat(values * factor, starts) for factor in factors], axis=1
        )
        return {
            "set_id": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            "size": pa.array(sizes),
            "signature": pa.array(
                [row.tobytes() for row in (minima ^ (minima >> 16)).astype("<u2")],
                pa.binary(),
            ),
        }

    def survivors(
        self, signatures: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the row pairs that pass pruning. A pair is dropped at the first batch it fails."""
        batches = (
            to_byte_buffer(signatures)[0]
            .view("<u2")
            .reshape(-1, self.hashes // self.batch_size, self.batch_size)
        )
        pair_indices = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in enumerate(self.fewest_matches):
            matches += (
                batches[left[pair_indices], batch]
                == batches[right[pair_indices], batch]
            ).sum(axis=1)
            pair_indices = pair_indices[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(pair_indices):
                break
        return pair_indices

    def first_shared_band(
        self, signatures: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        values = (
            to_byte_buffer(signatures)[0]
            .view("<u2")
            .reshape(-1, self.hashes)[:, : self.bands * self.band_size]
        )
        return (
            (values[left] == values[right])
            .reshape(-1, self.bands, self.band_size)
            .all(axis=2)
            .argmax(axis=1)
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of ``text``, without hashing."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def are_similar(self, left: set, right: set) -> bool:
        return self.is_enough(len(left & right), len(left), len(right))

    def is_enough(self, intersection_size, left_size, right_size):
        """Check whether the set and intersection sizes meet the Jaccard threshold. Takes numbers, arrays or columns."""
        t = self.exact_threshold
        return (
            intersection_size * t.denominator
            >= (left_size + right_size - intersection_size) * t.numerator
        )
