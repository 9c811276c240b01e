"""Helpers for reading job output and comparing it with DuckDB SQL run over the same tables."""

import json
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tillflow.schemas import INPUT_TABLES


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows sorted with nulls first and timestamps as naive UTC datetimes."""
    table = _strip_timezones(result)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_topic_records(output_dir: str, topic: str) -> list[dict]:
    """Read a topic's records without using Spark."""
    files = Path(output_dir, "topics", f"topic={topic}").glob("batch=*/*.txt")
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match. Doubles use a tolerance, as summation order can vary."""
    actual = _strip_timezones(result)
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row, (actual_row, expected_row)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _strip_timezones(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    naive_fields = (
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    )
    return table.cast(pa.schema(naive_fields))
