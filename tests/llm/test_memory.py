"""Tests for operator memory usage outside the JVM heap, during and after a task."""

from pathlib import Path

import numpy as np
import pyarrow as pa

from barwright.llm.arrays import MAX_BATCH_BYTES, split_batches
from barwright.session import materialize_frame
from tests.builders import values


def get_anonymous_rss_mib():
    return (
        int(Path("/proc/self/status").read_text().partition("RssAnon:")[2].split()[0])
        / 1024
    )


def test_task_releases_freed_memory_to_os():
    for _ in split_batches([pa.record_batch({"text": ["one two"]})]):
        # The retained arrays fragment the heap, which prevents it from shrinking automatically.
        retained_arrays = [np.ones(4096) for _ in range(6400)][99::100]
        task_rss_mib = get_anonymous_rss_mib()
    assert get_anonymous_rss_mib() < task_rss_mib - 100
    assert sum(map(np.sum, retained_arrays)) == 64 * 4096


def test_arrow_batch_size_is_bounded_for_wide_rows(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    wide_df = spark.range(0, 3000, 1, 1).selectExpr("sequence(id, id + 999) AS shared")
    batch_sizes_df = materialize_frame(
        wide_df.mapInArrow(measure_batches, "rows bigint, bytes bigint"), "sizes"
    )
    assert sum(values(batch_sizes_df, "rows")) == 3000
    assert max(values(batch_sizes_df, "bytes")) < 1.1 * MAX_BATCH_BYTES
