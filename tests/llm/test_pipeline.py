"""Tests for the built-in jobs and the pipeline, on a synthetic corpus with cases for each stage."""

import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barwright.llm import jobs
from barwright.llm.tables import read_table
from barwright.session import materialize_frame
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_by_id,
    generate_text,
    add_conflicting_columns,
    replace_words,
)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 100) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 100).upper().replace(" ", "!! ")
    for doc_id in range(60, 80)
}
FOOTER = "\n".join(generate_text(seed, 4) for seed in (200, 201, 202))
ITEM = generate_text(300, 25)
EDGE_CASE_DOCS = {
    100: f"{generate_text(100, 90)}\n{FOOTER}",
    101: f"{generate_text(101, 90)}\n{FOOTER}",
    102: FOOTER,
    103: CLEAN_DOCS[0],
    104: replace_words(CLEAN_DOCS[1], [50]),
    105: f"{generate_text(105, 60)} {replace_words(ITEM, [12])}",
    106: None,
    107: "",
    108: f"{generate_text(108, 3000)} under the MIT License",
}
EXPECTED_RETAINED_IDS = {*CLEAN_DOCS, 100, 101, 106, 107, 108}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | EDGE_CASE_DOCS
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "xx",
                "source": "test",
                "n_chars": len(text or ""),
            }
            for doc_id, text in texts.items()
        ],
        "labels": [
            {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOCS)}
            for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        ],
        "benchmark": [{"item_id": 1, "text": ITEM}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), path / f"{name}.parquet")
    return str(path)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    docs_df = add_conflicting_columns(read_table(spark, folder, "documents"))
    dropped_ids_per_stage = [set(LOW_QUALITY_DOCS), {102}, {103, 104}, {105}]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_per_stage, strict=True
    ):
        retained_df = materialize_frame(stage(spark, docs_df, folder), name)
        assert retained_df.dtypes == docs_df.dtypes
        assert (
            collect_by_id(docs_df).keys() - collect_by_id(retained_df).keys()
            == dropped_ids
        )
        docs_df = retained_df
    assert collect_by_id(docs_df)[101].text == generate_text(101, 90)
    assert all(row.n_chars == len(row.text or "") for row in docs_df.collect())
    assert_conflicting_columns_preserved(docs_df)


def test_pipeline_packs_retained_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {piece.doc_id for piece in pieces} == EXPECTED_RETAINED_IDS
    assert max(piece.offset + piece.length for piece in pieces) == 4096
    assert {piece.ids for piece in pieces if piece.doc_id in (106, 107)} == {
        b"\1\0\0\0"
    }
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert (
        stage(spark, read_table(spark, folder, "documents").limit(0), folder).collect()
        == []
    )


def test_jobs_return_a_row_for_every_document(spark, folder):
    contamination, repeated_lines, repeated_substrings, licenses = results = [
        collect_by_id(job(spark, folder))
        for job in (
            jobs.benchmark_contamination,
            jobs.repeated_lines,
            jobs.repeated_substrings,
            jobs.license_labels,
        )
    ]
    assert all(
        result.keys() == (CLEAN_DOCS | LOW_QUALITY_DOCS | EDGE_CASE_DOCS).keys()
        for result in results
    )
    assert [row for row in contamination.values() if row.contaminated] == [
        (105, True, 1, 25, 1, 60, 1)
    ]
    assert repeated_lines[101] == (101, generate_text(101, 90), 3, 1)
    assert repeated_substrings[103] == (
        103,
        len(CLEAN_DOCS[0]),
        len(CLEAN_DOCS[0]),
        1,
        hashlib.sha256().hexdigest(),
    )
    assert licenses[108] == (108, 3004, 1, 3002, 3002, "mit", "mit", 0.7)
    assert licenses[106] == (106, 0, 0, None, None, "", "", 0)
