"""Helpers for building and reading test rows. Dates and timestamps are ISO strings, and amounts are plain numbers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from layered_mart.plans.warehouse import Run, Warehouse
from layered_mart.schemas import (
    COMMON_SALES_SCHEMA,
    DIMENSION_KEYS,
    MONEY,
    RATING,
    TIMESTAMP,
    Columns,
    to_ddl,
)
from layered_mart.sources.feeds import Feed

OPEN_END_DATE = "9999-12-31"
# A well-formed CSV line, valid for either feed.
VALID_CSV_LINE = (
    "1,2024-01-31,Town,State,100,Hats,Mill,North,4.0,200,300,5.00,10.00,6.00,4.00"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    TIMESTAMP: pa.timestamp("us"),
    MONEY: pa.decimal128(10, 2),
    RATING: pa.decimal128(2, 1),
}
_AMOUNTS = {"sales_price": 5, "revenue": 10, "product_cost": 6, "profit": 4}


def make_line(
    line_id: int, order_src_id: int | None, order_dt: str | None, **overrides
) -> dict:
    """Build a fully populated line that is valid for either feed."""
    return {
        "line_id": line_id,
        "delivered_on": "2024-02-15",
        "order_src_id": order_src_id,
        "order_dt": order_dt,
        "location": "Town",
        "state": "State",
        "country": "Land",
        "region": "City",
        "product_src_id": 100,
        "product_category": "Hats",
        "supplier_name": "Mill",
        "supplier_country": "North",
        "supplier_rating": 4,
        "buyer_src_id": 200,
        "branch_src_id": 300,
        **_AMOUNTS,
        **overrides,
    }


def make_csv_line_with_field(column: str, text: str) -> str:
    """Return ``VALID_CSV_LINE`` with the value of ``column`` replaced by ``text``."""
    return ",".join(
        {
            **dict(zip(COMMON_SALES_SCHEMA, VALID_CSV_LINE.split(","))),
            column: text,
        }.values()
    )


def make_fact(
    key: int,
    order_id: int,
    order_dt: str,
    insert_dt: str | None = "2024-01-01",
    **overrides,
) -> dict:
    """Build a core or mart fact row that references the first member of every dimension."""
    return {
        "transaction_id": key,
        "fact_id": key,
        "order_id": order_id,
        "order_dt": order_dt,
        **dict.fromkeys(DIMENSION_KEYS, 1),
        **_AMOUNTS,
        "insert_dt": insert_dt,
        "source_system": "SRC",
        "source_entity": "GLOBAL",
        "source_id": order_id,
        **overrides,
    }


def make_arrow_table(columns: Columns, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given columns, filling missing values with null."""
    string_rows = [
        {name: str(value) for name, value in row.items() if value is not None}
        for row in rows
    ]
    table = pa.Table.from_pylist(
        string_rows, pa.schema(dict.fromkeys(columns, pa.string()))
    )
    return table.cast(
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    )


def make_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(columns, records), to_ddl(columns))


def make_delivery(spark: SparkSession, feed: Feed, *lines: Mapping) -> DataFrame:
    return make_df(spark, feed.line_columns, lines)


def store(warehouse: Warehouse, name: str, *rows: Mapping) -> None:
    table = warehouse.table(name)
    table.append(make_df(warehouse.spark, table.layout.columns, rows).coalesce(1))


def start_run_at(warehouse: Warehouse, run_time: str) -> Run:
    return warehouse.start_run(datetime.fromisoformat(run_time))


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, nulls first. Return scalars if exactly one column is requested."""
    collected = [
        tuple(map(_normalize_value, row))
        for row in (rows.select(*columns) if columns else rows).collect()
    ]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def get_step_logs(warehouse: Warehouse, step: str) -> list:
    """Return the run log entries for a step, oldest first."""
    entries = warehouse.run_log.read().filter(f"procedure_name = '{step}'").collect()
    return sorted(entries, key=lambda entry: entry.log_id)


def _normalize_value(value):
    if isinstance(value, date):
        return str(value).removesuffix(" 00:00:00")
    return float(value) if isinstance(value, Decimal) else value
