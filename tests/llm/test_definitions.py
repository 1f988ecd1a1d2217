"""Tests that compare the deduplication jobs with their reference SQL definitions."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barwright.llm import definitions, jobs
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("job", "sql", "finding"),
    [
        (
            jobs.near_duplicates,
            definitions.NEAR_DUPLICATES_SQL,
            "component_id < doc_id",
        ),
        (jobs.repeated_substrings, definitions.REPEATED_SUBSTRINGS_SQL, "n_spans > 1"),
        (
            jobs.repeated_lines,
            definitions.REPEATED_LINES_SQL,
            "n_spans > 0 AND text != ''",
        ),
    ],
    ids=["near_duplicates", "repeated_substrings", "repeated_lines"],
)
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, job, sql, finding):
    sample = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    edge_case_rows = [
        {"doc_id": -1 - index, "text": text}
        for index, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    documents = pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = connection.register("documents", documents).sql(sql).to_arrow_table()
        assert connection.from_arrow(expected).filter(finding).fetchall()
    assert_same_rows(job(spark, str(tmp_path)), expected)
