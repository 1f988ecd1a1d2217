"""Corpus builders and assertion helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.session import create_local_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "é",
    "\0\0",
    "😀 İ K ß ΟΔΟΣ",
    "a b c\x1cd",
    "\n\n\nx\n",
]

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMN_NAMES = """
    salt rank slots before owner firsts first copy found scan spans suspect canonical block words
    doc_key hash place size shared digest group set_id label count a.b
""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka to mi ra sen lu do vi ne por"
) -> str:
    """Generate random synthetic words in which repeated 5-grams are unlikely."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows."""
    return create_local_frame(spark, rows, "doc_id bigint, text string")


def make_numbered_documents_df(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and len(set(df.columns)) == len(df.columns)
    assert all(
        row.asDict()[name] == f"my {name}"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
