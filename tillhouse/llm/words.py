"""Word splitting and n-gram hashing for batches of texts."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_byte_buffer,
    sliding_uint64,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")


def _make_translation_table(separators: str, lower: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


# Translation tables that map word separators to spaces. Lowercasing only affects ASCII A-Z.
WHITESPACE_TABLE = _make_translation_table(string.whitespace, lower=False)
LOWERCASE_WHITESPACE_TABLE = _make_translation_table(string.whitespace, lower=True)
LOWERCASE_NO_PUNCTUATION_TABLE = _make_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), lower=True
)


@dataclass
class Words:
    """Texts split into words. ``data`` holds the space-terminated words; text ``i`` starts at word ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        data, offsets = to_byte_buffer(texts)
        data = np.frombuffer(
            np.insert(data, offsets[1:], _SPACE).tobytes().translate(translation_table),
            np.uint8,
        )
        keep_mask = data != _SPACE
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        return cls(
            data[keep_mask],
            np.searchsorted(word_ends, offsets + np.arange(len(offsets))),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def starts(self) -> np.ndarray:
        """The byte offset of each word in ``data``, followed by the end offset of the buffer."""
        return np.concatenate([[0], np.flatnonzero(self.data == _SPACE) + 1])

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64(self.data)
        starts = self.starts[:-1]
        sizes = np.diff(self.starts) - 1

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.astype(np.uint64)
            return mix64(
                (blocks[positions] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN_RATIO_64
            )

        hashes = hash_blocks(starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = hash_blocks(
            starts[long_words].repeat(tail_counts) + tail_offsets,
            sizes[long_words].repeat(tail_counts) - tail_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def windows(self, size: int) -> np.ndarray:
        """Return the starting word index of every n-gram of length ``size`` that lies within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def phrases(self, start: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Return the bytes of each word range ``[start, stop)``, including the trailing space."""
        return to_binary_array(
            self.data, self.starts[start], self.starts[stop] - self.starts[start]
        )


def gram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of every n-gram of length ``size``, indexed by its first word."""
    ngrams = word_hashes[: max(len(word_hashes) - size + 1, 0)].copy()
    for shift in range(1, size):
        ngrams *= GOLDEN_RATIO_64
        ngrams += word_hashes[shift : shift + len(ngrams)]
    return mix64(ngrams)
