"""Compare Spark results with DuckDB results computed from the same tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, Row

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


class QueryResult(NamedTuple):
    types: dict[str, str]
    rows: list[Row]


def collect_result(df: DataFrame) -> QueryResult:
    return QueryResult(dict(df.dtypes), df.collect())


def query(data_dir: str | Path, sql: str) -> QueryResult:
    """Run a SQL query in DuckDB, registering the archive tables it references as views."""
    connection = duckdb.connect()
    connection.execute("SET threads = 2")
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
    types = {
        name: dtype.lower()
        for name, dtype, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
    }
    rows = [Row(**dict(zip(types, row))) for row in connection.sql(sql).fetchall()]
    return QueryResult(
        {name: _SPARK_TYPE_NAMES.get(dtype, dtype) for name, dtype in types.items()},
        rows,
    )


def assert_results_equal(
    actual: QueryResult, expected: QueryResult, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that columns, types and rows match, excluding ``ignored_columns``, which only ``actual`` has."""
    assert {
        name: dtype
        for name, dtype in actual.types.items()
        if name not in ignored_columns
    } == expected.types
    actual_counts, expected_counts = (
        _count_rows(result.rows, list(expected.types)) for result in (actual, expected)
    )
    surplus = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not surplus and not missing
    ), f"in {list(expected.types)}:\nsurplus {surplus}\nmissing {missing}"


def _count_rows(rows: Iterable[Row], columns: Sequence[str]) -> Counter:
    def round_if_float(value):
        return float(f"{value:.10g}") if isinstance(value, float) else value

    return Counter(tuple(round_if_float(row[name]) for name in columns) for row in rows)
