"""Test token IDs against the reference tokenizer, and sequence packing against a sequential bin-packing reference."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_checked_rows,
    text,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import assemble_sequences, pack_pieces, plan_packing
from tillhouse.llm.tokens import Encoder

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1f",
    "\0",
    "a",
    "The",
    "'s",
    "12",
    "é",
]
TEXT_FRAGMENTS += ["日本", "😀", "…", ".", "<", "<|endoftext|>"]


@cache
def load(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return Encoder(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@example(texts=["", "a\n\n", "a", "\n", "a"])
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_full_text_tokenization(name, texts):
    encoder, tokenizer = load(name)
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(body, add_special_tokens=False).ids for body in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


def reference_packing(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequences = []
    while large_lengths:
        sequences.append([large_lengths.pop()])
        if candidate_lengths := [
            length for length in large_lengths if length + sequences[-1][0] <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            sequences[-1].append(candidate_lengths[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_sequences := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidate_sequences, key=sum).append(length)
        else:
            sequences.append([length])
    return sequences


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_matches_reference_packing(lengths):
    sequence_lengths = defaultdict(int)
    placed_counts = Counter()
    for placement in plan_packing(Counter(lengths), 24):
        assert placement.first == placed_counts[placement.length]
        placed_counts[placement.length] += placement.pieces
        for sequence_id in range(
            placement.sequence, placement.sequence + placement.pieces // placement.each
        ):
            assert sequence_lengths[sequence_id] == placement.offset
            sequence_lengths[sequence_id] += placement.each * placement.length
    assert placed_counts == Counter(lengths)
    assert sorted(sequence_lengths.values()) == sorted(
        map(sum, reference_packing(lengths, 24))
    )


def test_plan_stays_small_for_a_trillion_pieces():
    assert (
        len(
            plan_packing(
                {length: 10**11 // (length + 50) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 2047,
        " a" * 2048,
        text(0, 20_000),
        *(text(seed, 7 * seed) for seed in range(60)),
    ]
    input_rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    packed_df = pack_pieces(
        queries.tokenize_with_checksums(create_documents_df(spark, input_rows))
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 2048
    assert len(sequences) <= sum(map(len, sequences.values())) / 2048 + 2
    actual, expected = Counter(), Counter()
    for row in packed_df.collect():
        token_ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert zlib.crc32(token_ids) == row.ids_crc32
        actual[row.doc_id, row.piece, row.start, *token_ids] += 1
    for doc_id, body in input_rows:
        token_ids = [
            *load(queries.TOKENIZER)[1]
            .encode(body or "", add_special_tokens=False)
            .ids,
            0,
        ]
        boundaries = [0, *range(len(token_ids), 0, -2048)[::-1]]
        expected.update(
            (doc_id, piece, boundaries[piece], *token_ids[boundaries[piece] : stop])
            for piece, stop in enumerate(boundaries[1:])
        )
    assert actual == expected


def test_passthrough_columns_empty_input_and_invalid_lengths(spark):
    packed_rows = collect_checked_rows(
        pack_pieces(
            create_documents_df(spark, [(6,), (4,)], "length long"), capacity=10
        )
    )
    assert sorted(
        (row["sequence_id"], row["offset"], row["length"]) for row in packed_rows
    ) == [(0, 0, 6), (0, 6, 4)]
    assert pack_pieces(
        queries.tokenize_with_checksums(create_documents_df(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_documents_df(spark, [(0,), (11,), (None,), (5,)], "length long"),
            capacity=10,
        )
