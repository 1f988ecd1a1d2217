"""Helpers to compare a DataFrame with reference SQL or another DataFrame, ignoring row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barwright.operators.bars import build_bars, union_levels
from barwright.operators.trades import (
    decode_trades,
    eligible_trades,
    format_for_export,
    stored_trades,
)
from barwright.sources.raw_tables import SCHEMAS
from barwright.warehouse.catalog import Warehouse
from tests.builders import make_reports_df


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        # Parquet min/max statistics exclude NaN, so DuckDB would wrongly infer there are no NaNs.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, with a tolerance for floating-point values."""
    left = _canonicalize(actual)
    right = _canonicalize(expected)
    assert _get_column_types(left) == _get_column_types(right)
    assert len(left) == len(right)
    for name in left.column_names:
        assert left[name].is_null().equals(right[name].is_null()), name
        if pa.types.is_floating(left[name].type):
            np.testing.assert_allclose(
                left[name], right[name], 1e-9, 1e-9, err_msg=name
            )
        elif not left[name].equals(right[name]):
            assert left[name].to_pylist() == right[name].to_pylist(), name


def assert_warehouse_matches(warehouse: Warehouse, rows: list[dict]) -> None:
    """Assert that the stored trades and all bar levels match a full recompute from `rows`."""
    reports_df = make_reports_df(warehouse.spark, rows)
    conventions = warehouse.conventions
    expected_trades_df = decode_trades(
        stored_trades(reports_df, conventions), conventions
    )
    assert_same_rows(
        format_for_export(warehouse.trades()), format_for_export(expected_trades_df)
    )
    eligible_df = eligible_trades(reports_df, conventions)
    bars_by_level = {
        level: build_bars(eligible_df, level) for level in warehouse.levels
    }
    assert_same_rows(warehouse.all_bars(), union_levels(bars_by_level))


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _canonicalize(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    normalized_fields = [
        (name, pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type)
        for name, data_type in _get_column_types(table)
    ]
    sortable_fields = [
        field for field in normalized_fields if not pa.types.is_nested(field[1])
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field[1])
    )
    return table.cast(pa.schema(normalized_fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
