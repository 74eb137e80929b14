"""Encode texts as token ids using a ``tokenizers`` vocabulary."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_byte_buffer, to_list_array, counts_to_offsets
from tillhouse.llm.memory import release_memory

# UTF-8 lead bytes of all Unicode whitespace and ASCII control characters.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 32 << 20


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    Byte-level BPE never merges across the start of a word, so each word is encoded once and stored in a size-limited
    cache. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json.encode()
        self._by_word = _splits_before_words(config)
        if self._by_word:
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            self._starts_word = np.ones(256, bool)
            self._starts_word[
                [
                    *_WHITESPACE_LEAD_BYTES,
                    *(content[0] for content in added_tokens.values()),
                ]
            ] = False
            token_sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            token_sizes |= {
                token_id: len(content) for token_id, content in added_tokens.items()
            }
            self._token_bytes = np.zeros(max(token_sizes) + 1, np.int64)
            self._token_bytes[list(token_sizes)] = list(token_sizes.values())
            self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """Load the tokenizer lazily, so that an unused encoder is small enough to serialize to tasks."""
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        release_memory()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        if not self._by_word:
            encoded = self._encode_each(texts.to_pylist())
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self._may_cut(data[:-1], data[1:])
        # Ignore the lookahead at a text's last byte, since the next byte belongs to another text.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_string(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(bounds, offsets)],
        )

    def _may_cut(self, current_bytes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that are guaranteed to start a token, using one byte of lookahead."""
        return (
            (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
        ) & self._starts_word[next_bytes]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Concatenate words at safe token boundaries, encode them in bulk, and split the ids by token byte length."""
        data, offsets = to_byte_buffer(words)
        next_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        joins_previous = self._may_cut(data[offsets[:-1]], next_bytes)
        joins_previous[::_WORDS_PER_CALL] = False
        bounds = [*offsets[:-1][~joins_previous], len(data)]
        ids = self._encode_each(
            [
                data[start:stop].tobytes().decode()
                for start, stop in zip(bounds, bounds[1:])
            ]
        ).flatten()
        return to_list_array(
            np.searchsorted(
                counts_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
            ),
            ids,
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts
        ]
        return pa.array(ids, pa.list_(pa.uint32()))


def _splits_before_words(config: dict) -> bool:
    """Return whether the tokenizer preserves all bytes and always starts a token at the space before a word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in config["added_tokens"]
        )
    )
