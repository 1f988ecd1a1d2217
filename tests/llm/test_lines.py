"""Tests for sliding-window line deduplication."""

import random

import pytest

from barwright.llm.lines import remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    collect_by_id,
    make_documents_df,
    make_numbered_documents_df,
    add_conflicting_columns,
)


def deduplicate_lines_brute_force(texts, window):
    seen = set()
    for text in texts:
        lines, removed_ranks = (text or "").split("\n"), set()
        nonblank_indexes = [
            index for index, line in enumerate(lines) if line.strip(" \t\r")
        ]
        for start in range(len(nonblank_indexes) - window + 1):
            window_lines = tuple(
                lines[n].strip(" \t\r")
                for n in nonblank_indexes[start : start + window]
            )
            if window_lines in seen:
                removed_ranks.update(range(start, start + window))
            seen.add(window_lines)
        removed_indexes = {nonblank_indexes[rank] for rank in removed_ranks}
        removed_indexes.update(
            *(
                range(nonblank_indexes[n], nonblank_indexes[n + 1])
                for n in removed_ranks
                if n + 1 in removed_ranks
            )
        )
        yield text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indexes
        )


def run_line_deduplication(spark, texts, **kwargs):
    rows = collect_by_id(
        remove_repeated_lines(make_numbered_documents_df(spark, texts), **kwargs)
    )
    return [rows[doc_id].text for doc_id in range(len(texts))]


def test_overlapping_windows_merge_into_one_span(spark):
    texts = ["a\nb\nc\nd", "x\n a\n\nb\nc\r\nd\ny", "a\nb\nz\nc\nd"]
    rows = collect_by_id(
        remove_repeated_lines(make_numbered_documents_df(spark, texts))
    )
    assert [rows[doc_id].text for doc_id in range(3)] == [texts[0], "x\ny", texts[2]]
    assert rows[1].removed_lines == [(1, 6)]


@pytest.mark.parametrize("window", [1, 3])
def test_matches_brute_force(spark, many_slices, window):
    rng = random.Random(window)
    lines = ["a", "b", "c", " a ", "d\r", "e", "f", "", "  "]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    assert run_line_deduplication(spark, texts, window=window) == list(
        deduplicate_lines_brute_force(texts, window)
    )


def test_removes_duplicate_lines_within_long_document(spark):
    half = "\n".join(map(str, range(40_000)))
    assert run_line_deduplication(spark, [f"{half}\n{half}"]) == [half]


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (None, "a\nb\nc"),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (None, "p\nq\nr"),
        (None, None),
    ]
    result = (
        remove_repeated_lines(make_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, result), key=str) == sorted(
        [(None, ""), *rows[1:]], key=str
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    result_df = remove_repeated_lines(
        add_conflicting_columns(make_numbered_documents_df(spark, ["a\nb\nc"] * 2))
    )
    assert_conflicting_columns_preserved(result_df)
    assert_no_python_udfs(result_df)
    assert run_line_deduplication(spark, []) == []
