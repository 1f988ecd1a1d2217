"""The holdout split and size-bounded sampling of labelled training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from barwright.session import collect_bounded, create_local_frame

MAX_LABELS = 1_000


def is_held_out(doc_id: Column) -> Column:
    """Return true for the 25% of ids held out for model evaluation, and for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(True))


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, balanced: bool
) -> list[Row]:
    """Collect up to `max_rows` distinct (`text`, `label`) rows with at most `max_bytes` of text.

    `labels` has columns `doc_id` and `label`. Texts are never truncated, and any larger than 5% of
    `max_bytes` are skipped, as are rows with nulls. A `balanced` sample splits both limits equally
    across labels; otherwise the label distribution is preserved. The sample and its order depend
    only on the input rows. Ids are sampled first so that only the selected texts are shuffled.
    """
    if min(max_rows, max_bytes) < 1:
        raise ValueError("max_rows and max_bytes must be at least 1")
    stratum = F.col("label").cast("string") if balanced else F.lit("all")
    labels = labels.select("doc_id", "label", stratum.alias("part")).dropna()
    counts = collect_bounded(labels.groupBy("part").count(), MAX_LABELS, "labels")
    if not counts:
        return []
    rows_per_stratum = max_rows // len(counts)
    bytes_per_stratum = max_bytes // len(counts)

    # Downsample to about twice the target row count to keep the window partitions below small.
    rates = [(name, 2 * rows_per_stratum / count) for name, count in counts]
    rates_df = create_local_frame(docs.sparkSession, rates, "part string, rate double")
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    stratum_window = Window.partitionBy("part").orderBy("lot", "label")
    sampled_ids = (
        labels.join(F.broadcast(rates_df), "part")
        .withColumn("lot", sample_key)
        .filter("lot < rate")
        .distinct()
        .withColumn("rank", F.row_number().over(stratum_window))
        .filter(F.col("rank") <= rows_per_stratum)
    )
    cumulative_window = stratum_window.orderBy("lot", "label", "text")
    return (
        docs.select("doc_id", "text")
        .filter(F.octet_length("text") <= min(bytes_per_stratum, max_bytes / 20))
        .join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("part", "label", "text")
        .agg(F.min("lot").alias("lot"))
        .withColumn("rank", F.row_number().over(cumulative_window))
        .withColumn("size", F.sum(F.octet_length("text")).over(cumulative_window))
        .filter(
            (F.col("rank") <= rows_per_stratum) & (F.col("size") <= bytes_per_stratum)
        )
        .orderBy("lot", "label", "text")
        .select("text", "label")
        .take(max_rows)
    )
