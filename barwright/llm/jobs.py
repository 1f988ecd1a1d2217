"""Predefined jobs that each apply one operator, with standard parameters, to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.decontamination import find_overlaps
from barwright.llm.jaccard import find_near_duplicate_groups
from barwright.llm.language import identify_languages, train_language_model
from barwright.llm.licenses import scan_licenses
from barwright.llm.lines import remove_repeated_lines
from barwright.llm.packing import pack_pieces
from barwright.llm.quality import QualityModel, score_quality, train_quality_model
from barwright.llm.sampling import is_held_out
from barwright.llm.substrings import remove_repeated_substrings
from barwright.llm.tables import read_table
from barwright.llm.tokens import tokenize_into_pieces
from barwright.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules

QUALITY_THRESHOLD = 0.7

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def build_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in packed training sequences of 4,096 tokens."""
    pieces = build_token_pieces(read_table(spark, folder, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses each document mentions, with match positions for the three most common."""
    base_labels = F.sort_array(F.array_distinct("base_matches.label"))
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("base_matches").cast("bigint").alias("n_base"),
        F.array_min("base_matches.start").cast("bigint").alias("first_word"),
        F.array_max("base_matches.start").cast("bigint").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out(F.col("doc_id"))
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def compute_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, build_quality_model(spark, folder)).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing benchmark text, with the matched item count and longest overlap."""
    docs = read_table(spark, folder, "documents")
    overlap_stats = (
        find_overlaps(docs, read_table(spark, folder, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max(F.struct("n_words", "item_id", "doc_start", "n_substituted")).alias(
                "longest"
            ),
        )
    )
    return (
        docs.select("doc_id")
        .join(overlap_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("longest").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "longest.*",
        )
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in 50-byte repeats of earlier documents, and hash the rest."""
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document any three-line sequences that appear earlier in the corpus."""
    n_removed_lines = F.expr(
        "aggregate(removed_lines, 0L, (lines, span) -> lines + span.stop - span.start)"
    )
    return remove_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        "text",
        n_removed_lines.alias("n_removed_lines"),
        F.size("removed_lines").cast("bigint").alias("n_spans"),
    )


def compute_url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Allow or block each page by applying the standard URL rules and then the blocklist."""
    return apply_url_rules(pages.select("page_id", "url"), blocklist, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "listed"
    )


def build_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train a quality model on the folder's labels, excluding the held-out set."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out(F.col("doc_id")))
    return train_quality_model(read_table(spark, folder, "documents"), labels)


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces and add a checksum of each piece's token ids.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
