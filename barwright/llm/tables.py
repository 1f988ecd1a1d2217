"""Reader for a corpus stored as a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.sources.filesystem import escape_glob


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<folder>/<name>.parquet`. The jobs require at least these columns:

    - `documents`: doc_id, text, and lang for training language identification
    - `labels`: doc_id, quality (1 for good, 0 for bad)
    - `benchmark`: item_id, text
    - `pages`: page_id, url
    """
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))
