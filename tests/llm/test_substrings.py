"""Tests for byte-level substring deduplication against a brute-force reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barwright.llm import chunks
from barwright.llm.substrings import remove_repeated_substrings
from barwright.llm.suffix_index import SuffixIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
    add_conflicting_columns,
)


def deduplicate_substrings_brute_force(texts, length):
    seen = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], retained_bytes


def generate_overlapping_texts(seed):
    """Generate texts from a few shared passages, including periodic strings and runs of NUL bytes."""
    rng = random.Random(seed)
    passages = [generate_text(i, 40, "ka tö mi ré 語 lu") for i in range(8)]
    passages += ["a" * 200, "abc" * 70, "\0" * 120, passages[0][:60] + "\0" * 40]

    def sample_fragment():
        excerpt = rng.choice(passages)[rng.randrange(30) :][: rng.randrange(130)]
        return rng.choice([excerpt, str(rng.random())])

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(1, 7))) for _ in range(250)
    ]
    return [*texts, *EDGE_CASE_TEXTS, *texts[:20]]


@pytest.mark.parametrize(
    ("length", "chunk_bytes"),
    [(50, 2**22), (50, 9_000), (50, 1_500), (8, 20_000), (21, 6_000)],
)
def test_matches_brute_force_across_chunk_sizes(spark, length, chunk_bytes):
    texts = generate_overlapping_texts(chunk_bytes)
    result_df = remove_repeated_substrings(
        make_numbered_documents_df(spark, texts), length, chunk_bytes
    )
    assert sorted(result_df.collect()) == list(
        deduplicate_substrings_brute_force(texts, length)
    )


def test_matches_brute_force_with_three_hop_shuffle(spark, monkeypatch):
    monkeypatch.setattr(chunks, "MAX_FAN_OUT", 3)
    texts = generate_overlapping_texts(1)
    result_df = remove_repeated_substrings(
        make_numbered_documents_df(spark, texts), chunk_bytes=3_000
    )
    assert sorted(result_df.collect()) == list(
        deduplicate_substrings_brute_force(texts, 50)
    )


def test_match_requires_full_window_in_one_earlier_document(spark):
    text = generate_text(1, 40)
    other_text = generate_text(2, 20)
    texts = [text[:30], text[30:60], text[:60], text[:49], text[:50], other_text * 2]
    rows = sorted(
        remove_repeated_substrings(make_numbered_documents_df(spark, texts)).collect()
    )
    assert [row.removed for row in rows] == [[], [], [], [], [(0, 50)], []]


def test_handles_nulls_duplicate_ids_and_long_documents(spark):
    long_text = generate_text(1, 150_000) + "z" * 100_000
    rows = [
        (None, long_text),
        (2**62, f"<{long_text}>"),
        (-1, long_text),
        (-1, long_text),
        (-1, None),
        (3, None),
    ]
    result_df = remove_repeated_substrings(
        add_conflicting_columns(make_documents_df(spark, rows))
    )
    assert sorted(result_df.collect()) == [
        (-1, len(long_text), [], long_text.encode()),
        (3, 0, [], b""),
        (2**62, len(long_text) + 2, [(1, len(long_text) + 1)], b"<>"),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""], ["short"]])
def test_handles_input_shorter_than_window(spark, texts):
    result_df = remove_repeated_substrings(make_numbered_documents_df(spark, texts))
    assert sorted(result_df.collect()) == list(
        deduplicate_substrings_brute_force(texts, 50)
    )


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=120), st.integers(1, 9)
)
def test_suffix_index_finds_first_occurrences_with_logarithmic_level_count(
    byte_values, batch_size
):
    text = bytes(byte_values)
    index = SuffixIndex(np.frombuffer(text, np.uint8), depth=4)
    starts = np.arange(len(text) - 3)
    for num_batches, batch in enumerate(
        np.split(starts, starts[batch_size::batch_size]), start=1
    ):
        assert index.add(batch).tolist() == [
            text.index(text[offset : offset + 4]) for offset in batch
        ]
        assert sum(level.batches for level in index.levels) == num_batches
        assert len(index.levels) == num_batches.bit_count()
    for level in index.levels:
        suffixes = [text[start : start + 4] for start in level.starts]
        assert suffixes == sorted(suffixes)
