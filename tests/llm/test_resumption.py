"""Tests for checkpointing the pipeline and resuming it after a stage fails."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barwright.session import materialize_frame, get_shared_folder
from tests.llm.corpora import make_numbered_documents_df


def test_resume_reruns_only_the_failed_stage(spark, tmp_path, monkeypatch):
    stage_calls = []

    def drop_nulls(spark, docs, sf_dir):
        stage_calls.append("drop_nulls")
        return materialize_frame(docs.dropna(), "passing")

    def uppercase_on_retry(spark, docs, sf_dir):
        stage_calls.append("shout")
        is_retry = F.lit(stage_calls.count("shout") > 1)
        text_col = F.when(is_retry, F.upper("text")).otherwise(
            F.raise_error("disk full")
        )
        return materialize_frame(docs, "passing").withColumn("text", text_col)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("drop_nulls", drop_nulls), ("shout", uppercase_on_retry)],
    )
    make_numbered_documents_df(spark, ["a", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_dir = str(tmp_path)
    output_dir = str(tmp_path / "out [1]")
    with pytest.raises(Exception, match="disk full"):
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, output_dir)
    checkpoint_dirs = corpus_pipeline.run_with_checkpoints(
        spark, corpus_dir, output_dir
    )

    assert (
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, output_dir)
        == checkpoint_dirs
    )
    assert stage_calls == ["drop_nulls", "shout", "shout"]
    assert pq.read_table(checkpoint_dirs["shout"]).to_pylist() == [
        {"doc_id": 0, "text": "A"}
    ]
    assert not list(Path(urlparse(get_shared_folder(spark)).path).glob("passing-*"))
