"""Tests for tokenizing documents into pieces and packing the pieces into sequences."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barwright.llm.packing import assemble_sequences, pack_pieces, plan_slots
from barwright.llm.tokens import TOKEN_ID_DTYPE, tokenize_into_pieces
from barwright.session import create_local_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
    add_conflicting_columns,
)


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_lengths_sequentially(lengths, capacity):
    """Pack pieces one at a time as a reference and return the sorted sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop())
        if candidates := [
            length
            for length in large_lengths
            if sequence_lengths[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            sequence_lengths[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if fitting_lengths := [
            used for used in sequence_lengths if used + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(fitting_lengths))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_contiguous_sequence_lengths(placements):
    """Assert that (sequence, offset, length) placements have no gaps; return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9)))
def test_slot_plan_matches_sequential_packing(counts):
    placements, ranks = [], Counter()
    for slots in plan_slots(counts, 30):
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] += slots.sequences * slots.each
        placements += [
            (
                slots.first_sequence + sequence_index,
                slots.offset + slot_index * slots.length,
                slots.length,
            )
            for sequence_index in range(slots.sequences)
            for slot_index in range(slots.each)
        ]
    assert ranks == counts
    assert get_contiguous_sequence_lengths(placements) == pack_lengths_sequentially(
        list(Counter(counts).elements()), 30
    )


def test_slot_plan_stays_small_for_billions_of_pieces():
    assert (
        len(plan_slots({length: 10**10 // length for length in range(1, 4097)}, 4096))
        < 50_000
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trips_every_document(spark, many_slices, name):
    texts = [generate_text(seed, seed % 23) for seed in range(90)] + [
        generate_text(1, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    texts += ["a " * 63, "a " * 64, "it's 12~3 ~ <|endoftext|>x e ́é"]
    pieces_df = tokenize_into_pieces(
        make_numbered_documents_df(spark, texts), tokenizer_path(name), 64, 1
    )
    packed_df = pack_pieces(pieces_df, 64)
    rows = packed_df.collect()
    assert all(row.start == 64 * row.piece for row in rows)
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert get_contiguous_sequence_lengths(placements) == pack_lengths_sequentially(
        [row.length for row in rows], 64
    )

    restored = {}
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        restored |= {
            (p.doc_id, p.piece): token_ids[p.offset :][: p.length]
            for p in sequence.pieces
        }
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = {}
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected |= {
            (doc_id, start // 64): token_ids[start : start + 64]
            for start in range(0, len(token_ids), 64)
        }
    assert restored == expected


def test_duplicate_rows_and_null_ids_get_distinct_slots(spark):
    docs_df = make_documents_df(spark, [(1, "a b"), (None, "a b")] * 20)
    pieces_df = tokenize_into_pieces(docs_df, tokenizer_path(), 12, 1)
    packed_df = pack_pieces(add_conflicting_columns(pieces_df), 12)
    assert (
        get_contiguous_sequence_lengths(
            packed_df.select("sequence_id", "offset", "length").collect()
        )
        == [12] * 10
    )
    assert_conflicting_columns_preserved(packed_df)


def test_empty_input_returns_no_rows(spark):
    pieces_df = tokenize_into_pieces(
        make_numbered_documents_df(spark, []), tokenizer_path(), 8, 1
    )
    assert pack_pieces(pieces_df, 8).collect() == []


def test_rejects_piece_longer_than_sequence(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            create_local_frame(
                spark, [(1, 0, 9)], "doc_id bigint, piece int, length bigint"
            ),
            8,
        )
