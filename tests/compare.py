"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from aircheck.sources.schemas import TABLES


def sql_for(query) -> str | None:
    """Return a query's reference SQL from its companion ``_sql`` module, or ``None`` if it has none."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    table = _normalize_table(table)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a 1e-9 relative tolerance."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert [_type_name(field.type) for field in actual.schema] == [
        _type_name(field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(to_sorted_rows(actual), to_sorted_rows(expected)):
        assert got == wanted or all(
            map(_close, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_rows(actual: DataFrame, *expected: tuple) -> None:
    """Assert that ``actual`` contains exactly the ``expected`` rows, in any order."""
    unmatched_rows = to_sorted_rows(actual)
    for row in expected:
        assert row in unmatched_rows, f"{row} is not among {unmatched_rows}"
        unmatched_rows.remove(row)
    assert not unmatched_rows, f"unexpected rows {unmatched_rows}"


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.schema.names)


def _type_name(data_type: pa.DataType) -> str:
    return "nested" if pa.types.is_nested(data_type) else str(data_type)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
