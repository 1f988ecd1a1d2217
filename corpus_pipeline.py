"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the folder of input tables.
All but the last preserve the input columns. Stages handle nulls, empty texts and duplicate rows
the same way as the underlying `barwright.llm` operators.

    spark-submit corpus_pipeline.py /data/corpus /data/prepared
"""

from __future__ import annotations

import argparse
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import jobs
from barwright.llm.decontamination import drop_contaminated
from barwright.llm.jaccard import drop_near_duplicates
from barwright.llm.lines import remove_repeated_lines
from barwright.llm.packing import pack_pieces
from barwright.llm.quality import score_quality
from barwright.llm.tables import read_table
from barwright.operators.joins import unique_column_name
from barwright.session import build_session, materialize_frame, scratch_tables
from barwright.sources.filesystem import FileSystem, escape_glob


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by a quality classifier trained on `sf_dir`'s labels. Keeps null and blank texts."""
    score_col = unique_column_name("score", docs)
    scored_df = score_quality(docs, jobs.build_quality_model(spark, sf_dir), score_col)
    return scored_df.filter(F.col(score_col) >= jobs.QUALITY_THRESHOLD).drop(score_col)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and drop documents left blank as a result.

    `n_chars` is recomputed for texts that change.
    """
    spans_col = unique_column_name("spans", docs)
    deduped_df = remove_repeated_lines(docs, column=spans_col)
    is_changed = F.size(spans_col) > 0
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(deduped_df.n_chars),
        )
    return deduped_df.filter(~is_changed | F.col("text").rlike(r"\S")).drop(spans_col)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids` and its position in a 4,096-token sequence.

    Use `packing.assemble_sequences` to get one row per sequence.
    """
    return pack_pieces(jobs.build_token_pieces(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_frame(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, str]:
    """Run all stages, checkpointing each under `output`, and return the paths by stage name.

    A rerun resumes after the last completed stage, so changed input needs a new `output`. An
    interrupted stage is retried in a new attempt folder next to the old one. A stage's scratch
    tables are deleted as soon as it ends.
    """
    fs = FileSystem(spark, output)
    checkpoint_paths = {}
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        checkpoint_paths[name] = path = _resolve_attempt_folder(
            fs, f"{output.rstrip('/')}/{stage_number}-{name}"
        )
        if not fs.exists(path):
            with scratch_tables(spark):
                stage(spark, docs, sf_dir).write.parquet(path, compression="zstd")
        docs = spark.read.parquet(escape_glob(path))
    return checkpoint_paths


def _resolve_attempt_folder(fs: FileSystem, stage_folder: str) -> str:
    """Return the path of a stage's successful attempt, or else the path for its next attempt."""
    paths = (f"{stage_folder}/attempt-{attempt}" for attempt in itertools.count(1))
    return next(p for p in paths if fs.exists(f"{p}/_SUCCESS") or not fs.exists(p))


def main() -> None:
    """Run or resume the pipeline, and print each stage's row count and output folder."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for the results; give it again to resume"
    )
    args, spark = parser.parse_args(), build_session()
    for name, folder in run_with_checkpoints(spark, args.corpus, args.output).items():
        print(
            f"{name}: {spark.read.parquet(escape_glob(folder)).count():,} rows in {folder}"
        )


if __name__ == "__main__":
    main()
