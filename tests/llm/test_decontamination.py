"""Tests for benchmark overlap detection using spaced seeds."""

import random
import re
from itertools import combinations

import pytest

from barwright.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps
from barwright.session import create_local_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
    add_conflicting_columns,
    replace_words,
)


def make_benchmark_df(spark, texts):
    return create_local_frame(spark, enumerate(texts), "item_id bigint, text string")


def has_overlap_brute_force(text, item):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    if len(item_words) < 8:
        return bool(item_words) and doc_words == item_words
    length, max_mismatches = (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
    return any(
        sum(
            a != b
            for a, b in zip(doc_words[i : i + length], item_words[j : j + length])
        )
        <= max_mismatches
        for i in range(len(doc_words) - length + 1)
        for j in range(len(item_words) - length + 1)
    )


def test_reports_overlap_position(spark):
    item = generate_text(1, 30)
    leaked_text = replace_words(item, [6, 20]).upper().replace(" ", ",\n", 3)
    overlaps_df = find_overlaps(
        make_numbered_documents_df(spark, [f"{generate_text(2, 4)} {leaked_text}."]),
        make_benchmark_df(spark, ["", item]),
    )
    assert overlaps_df.collect() == [(0, 1, 4, 0, 30, 2)]


def test_tolerates_two_substitutions_but_not_three(spark):
    item = generate_text(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs_df = make_numbered_documents_df(
        spark, [replace_words(item, positions) for positions in substitutions]
    )
    overlaps = find_overlaps(docs_df, make_benchmark_df(spark, [item])).collect()
    assert sorted(row.doc_id for row in overlaps) == list(range(78))


@pytest.mark.parametrize("max_broadcast_rows", [0, 10_000])
def test_matches_brute_force_with_and_without_broadcast(spark, max_broadcast_rows):
    rng = random.Random(1)
    items = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([5, 8, 12, 14, 25, 30])
    ]
    items += [None, "", "la " * 20]
    texts = [*EDGE_CASE_TEXTS, "la " * 30, "la " * 12]
    for seed in range(100, 220):
        words = rng.choice(items[:6]).split()[rng.choice([0, 0, 3]) :]
        leaked_text = replace_words(
            " ".join(words), rng.choices(range(len(words)), k=seed % 6)
        )
        texts.append(
            f"{generate_text(seed, seed % 4)} {leaked_text} {generate_text(-seed, seed % 3)}"
        )
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_overlap_brute_force(text, item)
    }
    args = (
        make_numbered_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        OverlapRule(),
        max_broadcast_rows,
    )
    assert {row[:2] for row in find_overlaps(*args).collect()} == expected
    clean_ids = sorted(row.doc_id for row in drop_contaminated(*args).collect())
    assert clean_ids == sorted(
        set(range(len(texts))) - {doc_id for doc_id, _ in expected}
    )
    assert 20 < len(expected) < 100


def test_reports_each_occurrence_of_repeated_item(spark):
    item = generate_text(1, 20)
    overlaps_df = find_overlaps(
        make_numbered_documents_df(spark, [f"{item} and " * 20_000]),
        make_benchmark_df(spark, [item]),
    )
    assert sorted(row[2:5] for row in overlaps_df.collect()) == [
        (21 * n, 0, 20) for n in range(20_000)
    ]


def test_handles_very_long_item_alongside_many_short_matches(spark):
    item = generate_text(1, 20)
    long_item = generate_text(2, 70_000)
    docs_df = make_numbered_documents_df(
        spark, [f"{item} and " * 20_000, f"it says {long_item}"]
    )
    overlaps = find_overlaps(
        docs_df, make_benchmark_df(spark, [item, long_item])
    ).collect()
    expected = [(0, 0, 21 * n, 0, 20, 0) for n in range(20_000)] + [
        (1, 1, 2, 0, 70_000, 0)
    ]
    assert sorted(overlaps) == expected


def test_finds_items_of_any_length_across_excerpt_boundaries(spark):
    lengths = [15, 16, 31, 32, 33, 64]
    items = [generate_text(length, length) for length in lengths]
    docs_df = make_numbered_documents_df(
        spark,
        [f"{generate_text(1, offset)} {' '.join(items)}" for offset in range(130)],
    )
    assert sorted(
        find_overlaps(docs_df, make_benchmark_df(spark, items)).collect()
    ) == [
        (offset, item_id, offset + sum(lengths[:item_id]), 0, length, 0)
        for offset in range(130)
        for item_id, length in enumerate(lengths)
    ]


def test_very_short_item_must_match_entire_document(spark):
    item = generate_text(1, 7)
    docs_df = make_numbered_documents_df(
        spark,
        [
            f"{item.upper()}?",
            f"{item} {generate_text(2, 9)}",
            "Yes.",
            "yes no",
            "",
            "?",
        ],
    )
    overlaps_df = find_overlaps(docs_df, make_benchmark_df(spark, [item, "yes", "!"]))
    assert sorted(overlaps_df.collect()) == [(0, 0, 0, 0, 7, 0), (2, 1, 0, 0, 1, 0)]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    item = generate_text(1, 20)
    clean_text = generate_text(2, 20)
    rows = [
        (None, item),
        (None, clean_text),
        (1, clean_text),
        (1, clean_text),
        (1, f"{generate_text(3, 100_000)} {item}"),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [item, item]))
    assert clean_df.columns == docs_df.columns
    assert [row.text for row in clean_df.collect()] == [clean_text] * 3
    assert_conflicting_columns_preserved(clean_df)


def test_handles_empty_inputs(spark):
    assert (
        find_overlaps(
            make_numbered_documents_df(spark, []),
            make_benchmark_df(spark, [generate_text(1, 20)]),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_numbered_documents_df(spark, ["text"]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
