"""Maintain a registry of quarterly partitions for each fact table.

Spark creates a partition folder only when it first writes a row there. The registry also includes the
empty quarters in between, so reports and retention rules can rely on a contiguous range.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, date_format, lit

from layered_mart.functions.dates import trunc_to_quarter, build_quarter_range
from layered_mart.plans.warehouse import Run
from layered_mart.sources.feeds import union_all

# Partition label format for each layer, applied to the quarter's start date.
LABEL_FORMATS = {"core": "yyyyMM", "mart": "yyyy_MM"}


def record_quarters(run: Run, layer: str, quarters: Collection[str]) -> int:
    """Register every quarter from the earliest to the latest in ``quarters``; return the number added."""
    table = run.table(f"{layer}_quarters")
    with run.step(f"record_{layer}_quarters") as step:
        if quarters:
            quarter_range = build_quarter_range(
                run.spark,
                date.fromisoformat(min(quarters)),
                date.fromisoformat(max(quarters)),
            )
            quarter_range = quarter_range.withColumn(
                "partition_label", date_format("from_dt", LABEL_FORMATS[layer])
            )
            step.rows = table.append(
                quarter_range.join(table.read(), "from_dt", "left_anti")
            )["inserted"]
    return step.rows


def count_rows_per_quarter(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows by quarter start date (``from_dt``), ignoring rows with a null order date."""
    quarters = union_all(
        df.filter("order_dt IS NOT NULL").select(
            trunc_to_quarter().alias("from_dt"), lit(name).alias("origin")
        )
        for name, df in tables.items()
    )
    return quarters.groupBy("from_dt").agg(
        *(count_if(col("origin") == name).alias(name) for name in tables)
    )
