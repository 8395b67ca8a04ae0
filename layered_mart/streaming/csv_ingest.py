"""Streaming ingestion of CSV files into the landing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from layered_mart.functions.values import total
from layered_mart.plans.landing import land_lines
from layered_mart.plans.warehouse import Run, Warehouse


def land_csv_files(run: Run, lines: DataFrame) -> None:
    """Append a micro-batch from ``read_csv_stream`` to ``csv_rows``, and quarantine its malformed lines."""
    land_lines(run, lines)


def get_landed_totals(warehouse: Warehouse, group_by: Column) -> DataFrame:
    """Return landed and rejected line counts, revenue and latest order date, grouped by a ``file_name`` expression."""
    landed = warehouse.read("csv_rows").selectExpr(
        "file_name", "true AS landed", "revenue", "order_dt"
    )
    rejected = warehouse.read("rejected_csv_rows").selectExpr(
        "file_name", "false AS landed"
    )
    return (
        landed.unionByName(rejected, allowMissingColumns=True)
        .groupBy(group_by)
        .agg(
            count_if("landed").alias("landed_rows"),
            count_if(~col("landed")).alias("rejected_rows"),
            total("revenue").alias("revenue"),
            F.max("order_dt").alias("last_order_date"),
        )
    )
