"""Tests for incremental substring deduplication against a brute-force run over the full corpus."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barwright.llm.substring_archive import SubstringArchive, get_level_ranges
from tests.llm.corpora import (
    make_documents_df,
    make_numbered_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_substrings import (
    deduplicate_substrings_brute_force,
    generate_overlapping_texts,
)


@given(st.integers(0, 3000))
def test_levels_cover_each_batch_once_and_at_least_halve_in_size(num_batches):
    levels = get_level_ranges(num_batches)
    assert [batch_id for level in levels for batch_id in level] == list(
        range(num_batches)
    )
    assert all(len(older) >= 2 * len(newer) for older, newer in zip(levels, levels[1:]))


def test_incremental_batches_match_full_run(spark, tmp_path):
    texts, actual = generate_overlapping_texts(1), []
    batches = [texts[:15], [], texts[15:40], texts[40:90], texts[90:]]
    for batch_id, batch in enumerate(batches):
        result_df = SubstringArchive(spark, str(tmp_path)).add(
            batch_id, make_numbered_documents_df(spark, batch)
        )
        actual += [row[1:] for row in sorted(result_df.collect())]
    assert actual == [row[1:] for row in deduplicate_substrings_brute_force(texts, 50)]


def test_incomplete_batch_blocks_next_batch_until_retried(spark, tmp_path):
    archive = SubstringArchive(spark, str(tmp_path))
    long_text = generate_text(1, 50_000)
    null_id_text = generate_text(2, 30)
    first_df = add_conflicting_columns(
        make_documents_df(spark, [(7, long_text), (7, long_text), (None, null_id_text)])
    )
    second_df = make_documents_df(spark, [(1, long_text), (2, null_id_text), (3, None)])
    archive.add(0, first_df)
    next(tmp_path.rglob("_SUCCESS")).unlink()
    with pytest.raises(ValueError, match="batch 0 has not been added"):
        archive.add(1, second_df)

    assert [row.removed for row in archive.add(0, first_df).collect()] == [[]]
    retained_bytes = [row.kept for row in sorted(archive.add(1, second_df).collect())]
    assert retained_bytes == [b"", null_id_text.encode(), b""]


def test_rejects_negative_doc_ids(spark, tmp_path):
    with pytest.raises(ValueError, match="negative"):
        SubstringArchive(spark, str(tmp_path)).add(
            0, make_documents_df(spark, [(-1, "a")])
        )
