"""Shuffle small records, about one per word of the corpus, in compressed batches.

Shuffling one row per record would move several times the size of the corpus. Instead, the records
sent from one group to another are packed into a single row as a compressed columnar batch. With
very many groups, each batch would be nearly empty, so records are routed over multiple hops. Each
hop moves a record to a group whose id matches one more digit of the destination id.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from barwright.llm.arrays import find_run_starts

PACKED_RECORDS_SCHEMA = "group int, payload binary"

# Maximum number of groups that one group sends batches to in a single hop.
MAX_FAN_OUT = 2**14


def make_record_dtype(*fields: tuple[str, str]) -> np.dtype:
    """Build a structured dtype with `sender` and `receiver` group ids followed by `fields`."""
    return np.dtype([("sender", "<i4"), ("receiver", "<i4"), *fields])


def build_records(dtype: np.dtype, **columns: np.ndarray | int | bytes) -> np.ndarray:
    """Build one record per `receiver` entry, casting values to `dtype`. Omitted fields are 0."""
    records = np.zeros(len(columns["receiver"]), dtype)
    for name, column in columns.items():
        records[name] = column
    return records


def get_group_id(table: pa.Table) -> int:
    """Return the group id shared by all rows of the table."""
    return table["group"][0].as_py()


@dataclass(frozen=True)
class RecordShuffle:
    """Routes records among `groups` groups, distributed over `tasks` partitions."""

    groups: int
    tasks: int
    max_fan_out: int

    def pack(self, records: np.ndarray, group_id: int, hop: int = 0) -> pa.Table:
        """Pack the records at `group_id` into one compressed batch per next-hop group."""
        base = math.ceil(self.groups ** (1 / self._hops))
        stride = base**hop
        next_groups = (
            group_id
            + (records["receiver"] // stride % base - group_id // stride % base)
            * stride
        )
        order = np.argsort(next_groups, kind="stable")
        starts = find_run_starts(next_groups[order])
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = []
        for start, stop in pairwise([*starts, len(order)]):
            batch = records.take(order[start:stop])
            payloads.append(
                compress(b"".join(batch[name].tobytes() for name in batch.dtype.names))
            )
        groups = next_groups[order[starts]]
        return pa.table({"group": groups, "payload": pa.array(payloads, pa.binary())})

    def send(self, batches: DataFrame, dtype: np.dtype) -> GroupedData:
        """Shuffle packed records through any remaining hops and group them by receiver."""

        def make_relay(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda table: self.pack(
                unpack_records(table, dtype), get_group_id(table), hop
            )

        for hop in range(1, self._hops):
            batches = self.grouped(batches).applyInArrow(
                make_relay(hop), PACKED_RECORDS_SCHEMA
            )
        return self.grouped(batches)

    def grouped(self, df: DataFrame) -> GroupedData:
        return df.repartition(self.tasks, "group").groupBy("group")

    @property
    def _hops(self) -> int:
        return max(1, math.ceil(math.log(self.groups, self.max_fan_out)))


def unpack_records(batches: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress batches into records, sorted by sender and then by packing order."""
    buffers = list(
        map(zstandard.ZstdDecompressor().decompress, batches["payload"].to_pylist())
    )
    record_counts = [len(buffer) // dtype.itemsize for buffer in buffers]

    def read_column(field_dtype: np.dtype, offset: int) -> np.ndarray:
        stop = offset + field_dtype.itemsize
        chunks = (
            buffer[count * offset : count * stop]
            for buffer, count in zip(buffers, record_counts)
        )
        return np.frombuffer(b"".join(chunks), field_dtype)

    order = np.argsort(read_column(*dtype.fields["sender"]), kind="stable")
    columns = {name: read_column(*dtype.fields[name]) for name in dtype.names}
    return build_records(dtype, **columns).take(order)
