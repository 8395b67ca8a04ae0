"""Approximate aggregates computed from sketches whose size does not grow with the feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    quarter,
    when,
    year,
)

from layered_mart.functions.dates import trunc_to_quarter
from layered_mart.functions.values import all_not_null, literal, row_count
from layered_mart.plans.warehouse import Run
from layered_mart.schemas import MONEY, NOT_AVAILABLE, ORDER_QUARTER, TableLayout

# 2^14 HyperLogLog registers give a standard error of 0.8 percent in at most 16 KB.
SKETCH_BITS = 14
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = {"p50": 0.50, "p90": 0.90, "p99": 0.99}

BUYER_SKETCHES = TableLayout(
    {
        "country": "string",
        ORDER_QUARTER: "date",
        "delivered_on": "date",
        "feed_rows": "bigint",
        "buyers": "binary",
    },
    watermark="delivered_on",
)


def summarise_buyers(run: Run, lines: DataFrame) -> DataFrame:
    """Append HLL sketches of buyers per country and quarter for rows past the watermark; return all sketches."""
    table = run.table("buyer_sketches", BUYER_SKETCHES)
    if watermark := table.watermark():
        lines = lines.filter(col("delivered_on") > literal(watermark))
    sales = lines.filter(all_not_null(("order_dt", "buyer_src_id"))).fillna(
        NOT_AVAILABLE, ["country"]
    )
    sketches = sales.groupBy("country", trunc_to_quarter().alias(ORDER_QUARTER)).agg(
        F.max("delivered_on").alias("delivered_on"),
        row_count().alias("feed_rows"),
        hll_sketch_agg("buyer_src_id", SKETCH_BITS).alias("buyers"),
    )
    with run.step("summarise_buyers") as step:
        step.rows = table.append(sketches)["inserted"]
    return table.read()


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per country for each quarter and for all time (period 'all')."""
    quarter_label = format_string(
        "%04d-Q%d", year(ORDER_QUARTER), quarter(ORDER_QUARTER)
    )
    periods = sketches.withColumn("period", explode(array(quarter_label, lit("all"))))
    return periods.groupBy("country", "period").agg(
        F.sum("feed_rows").alias("feed_rows"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )


def estimate_revenue_percentiles(sales: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of revenue per category. Each result is an observed value."""
    with_revenue = sales.filter("revenue IS NOT NULL").fillna(
        NOT_AVAILABLE, ["product_category"]
    )
    # Integer cents lose no precision in the sketch's floating-point representation.
    revenue_cents = (col("revenue") * 100).cast("bigint")
    percentile_cents = percentile_approx(
        revenue_cents, list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    by_category = with_revenue.groupBy("product_category").agg(
        row_count().alias("feed_rows"), percentile_cents.alias("cents")
    )
    amount_exprs = (
        f"CAST(cents[{index}] * 0.01 AS {MONEY}) AS {name}"
        for index, name in enumerate(PERCENTILES)
    )
    return by_category.selectExpr("product_category", "feed_rows", *amount_exprs)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values of each ID column that account for at least ``min_share`` of all rows.

    The first pass finds candidates with a fixed number of counters per column and has no false negatives.
    The second pass counts these candidates, so the long tail of other values is never shuffled.
    """
    candidates = df.freqItems(list(columns), min_share * 0.9).first()
    candidate_cols = [
        when(col(name).isin(values), col(name)).alias(name)
        for name, values in zip(columns, candidates)
    ]
    # Non-candidate values are counted under null, so each column's counts sum to the total row count.
    unpivoted = df.select(*candidate_cols).unpivot(
        [], list(columns), "column_name", "key_value"
    )
    counts = unpivoted.groupBy("column_name", "key_value").count()
    with_totals = counts.selectExpr(
        "column_name",
        "key_value",
        "count AS approx_rows",
        "sum(count) OVER (PARTITION BY column_name) AS total_rows",
    )
    return with_totals.filter(
        f"key_value IS NOT NULL AND approx_rows >= total_rows * {min_share}BD"
    )
