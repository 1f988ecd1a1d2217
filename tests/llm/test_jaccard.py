"""Tests that check the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barwright.llm import jaccard
from barwright.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
    suffix_overlap_bound,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
    add_conflicting_columns,
    replace_words,
)


def shingle_set(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - size + 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def all_links(shingle_sets, threshold_percent):
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            yield a, b


def cluster_brute_force(texts, shingle_size, threshold_percent):
    shingle_sets, component_ids = [
        shingle_set(text, shingle_size) for text in texts
    ], list(range(len(texts)))
    for a, b in all_links(shingle_sets, threshold_percent):
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicate_texts(seed):
    """Generate texts by successive small edits, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(12):
        variants = [generate_text(cluster_id, rng.choice([6, 14, 40, 60, 120]))]
        for variant_id in range(16):
            words = rng.choice(variants).split()
            edit_length = rng.randint(0, len(words) // 6)
            position = rng.randrange(len(words))
            edits = [
                words[edit_length:],
                words
                + generate_text(100 * cluster_id + variant_id, edit_length).split(),
                [*words[:position], f"new{variant_id}", *words[position + 1 :]],
            ]
            variants.append(" ".join(rng.choice(edits)))
        texts += variants
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "A\tb\x0bC",
        "a b c",
        "É",
        "la " * 9,
        "la " * 30,
        "la la",
        texts[0],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("seed", "size", "percent"), [(1, 5, 80), (2, 2, 90), (3, 5, 100)]
)
def test_matches_brute_force(spark, seed, size, percent):
    texts = generate_near_duplicate_texts(seed)
    groups_df = find_near_duplicate_groups(
        make_numbered_documents_df(spark, texts), size, percent, chunk_bytes=9_000
    )
    assert sorted(groups_df.collect()) == cluster_brute_force(texts, size, percent)


def test_full_join_finds_all_groups_without_hub_pairs(spark, monkeypatch):
    original_hub_pairs = jaccard._hub_pairs
    texts = generate_near_duplicate_texts(4)
    monkeypatch.setattr(
        jaccard, "_hub_pairs", lambda *args: original_hub_pairs(*args).limit(0)
    )
    groups_df = find_near_duplicate_groups(make_numbered_documents_df(spark, texts))
    assert sorted(groups_df.collect()) == cluster_brute_force(texts, 5, 80)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicate_texts(5)
    shingle_sets = [shingle_set(text, 5) for text in texts]
    set_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    expected = [
        (a, b)
        for a, b in all_links(shingle_sets, 80)
        if (set_ids[a], set_ids[b]) == (a, b)
    ]
    members_df, pairs_df = find_similar_pairs(make_numbered_documents_df(spark, texts))
    assert [row.set_id for row in sorted(members_df.collect())] == set_ids
    assert sorted(pairs_df.collect()) == expected


def test_similarity_threshold_is_inclusive(spark):
    first = generate_text(1, 104).split()
    second = generate_text(2, 104).split()
    texts = map(" ".join, [first, first[:84], second, second[:83]])
    groups = sorted(
        find_near_duplicate_groups(make_numbered_documents_df(spark, texts)).collect()
    )
    assert groups == [(0, 100, 0), (1, 80, 0), (2, 100, 2), (3, 79, 3)]


def test_comparison_count_is_linear_in_group_size(spark, monkeypatch):
    base_text = generate_text(1, 200)
    original_verify = jaccard._verified
    comparison_counts = []

    def count_and_verify(candidates_df, *args):
        comparison_counts.append(candidates_df.distinct().count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    texts = [replace_words(base_text, [n % 200], f"copy{n}") for n in range(1500)] * 2
    groups_df = find_near_duplicate_groups(make_numbered_documents_df(spark, texts))
    assert groups_df.groupBy("component_id").count().collect() == [(0, 3000)]
    assert sum(comparison_counts) < 10 * 1500


def test_rejected_hub_pair_is_not_verified_again(spark, monkeypatch):
    original_verify = jaccard._verified
    compared_pairs = []

    def record_and_verify(candidates_df, *args):
        compared_pairs.extend(candidates_df.collect())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_verified", record_and_verify)
    # The first two texts share their rarest shingles, so only verification can reject the pair.
    prefix = generate_text(1, 30)
    suffixes = [generate_text(2, 70), generate_text(3, 70)]
    texts = [f"{prefix} {suffix}" for suffix in suffixes] + suffixes * 4
    groups_df = find_near_duplicate_groups(make_numbered_documents_df(spark, texts))
    assert sorted(groups_df.collect()) == cluster_brute_force(texts, 5, 80)
    assert compared_pairs == [(0, 1)]


@given(st.sets(st.integers(0, 80), min_size=1), st.sets(st.integers(0, 80), min_size=1))
def test_suffix_filter_never_underestimates_overlap(left, right):
    bound = suffix_overlap_bound(np.array(sorted(left)), np.array(sorted(right)))
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 50)
    long_text = generate_text(2, 150_000)
    rows = [(5, text), (-3, text), (-3, text), (None, text), (8, None), (9, None)]
    rows += [(2**62, long_text), (2**62 + 1, f"{long_text} more"), (4, "a"), (4, "b")]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, rows))
    ).cache()
    expected = [rows[index] for index in (1, 3, 4, 5, 6, 9)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_groups(make_numbered_documents_df(spark, [])).collect()
        == []
    )
