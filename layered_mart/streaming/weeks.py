"""Weekly event-time totals with a cutoff for late lines.

Spark's built-in event-time watermark silently drops late lines and advances per micro-batch.
Here the cutoff advances per delivery, and late lines are kept in a side table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, create_map, trunc

from layered_mart.functions.dates import subtract_days
from layered_mart.functions.values import literal, total
from layered_mart.operators.dedupe import latest_per_key
from layered_mart.operators.lookup import anti_join
from layered_mart.plans.warehouse import Run, Warehouse
from layered_mart.schemas import ARRIVAL_SCHEMA, MONEY, MONEY_TOTAL, TableLayout
from layered_mart.session import run_concurrently
from layered_mart.sources.feeds import GLOBAL
from layered_mart.storage.table import Table

ALLOWED_DAYS_LATE = 30

ACCEPTED_LINES = TableLayout(
    {**ARRIVAL_SCHEMA, "order_dt": "date", "revenue": MONEY}, watermark="delivered_on"
)
LATE_LINES = TableLayout(GLOBAL.line_columns, watermark="delivered_on")
WEEKS_BY_DELIVERY = TableLayout(
    {
        "delivered_on": "date",
        "week_start": "date",
        "latest_order_dt": "date",
        "accepted_lines": "bigint",
        "late_lines": "bigint",
        "revenue": MONEY_TOTAL,
    }
)


def count_weeks(run: Run, lines: DataFrame) -> None:
    """Add deduplicated international feed lines to the weekly totals. Deliveries must arrive in order.

    A line is late if it is dated more than 30 days before the latest order in earlier deliveries.
    Totals for incoming deliveries are recomputed from the stored lines, so a delivery may span
    several batches and reprocessing a batch is idempotent.
    """
    accepted = run.table("accepted_lines", ACCEPTED_LINES)
    late = run.table("late_lines", LATE_LINES)
    weeks = run.table("weeks_by_delivery", WEEKS_BY_DELIVERY)
    dated_lines = lines.filter("order_dt IS NOT NULL")
    with run.step("stream_weeks") as step:
        cutoffs = _compute_lateness_cutoffs(weeks.read(), dated_lines)
        if not cutoffs:
            return
        first_delivery = min(cutoffs)
        cutoff = create_map(
            *(literal(day) for pair in cutoffs.items() for day in pair)
        )[col("delivered_on")]
        step.rows, step.details["late"] = run_concurrently(
            run.spark,
            lambda: _append_new_lines(
                accepted, dated_lines.filter(col("order_dt") >= cutoff), first_delivery
            ),
            lambda: _append_new_lines(
                late, dated_lines.filter(col("order_dt") < cutoff), first_delivery
            ),
        )
        unchanged_totals = weeks.read().filter(
            col("delivered_on") < literal(first_delivery)
        )
        recomputed_totals = _aggregate_by_week(
            accepted.read(since=first_delivery), late.read(since=first_delivery)
        )
        weeks.replace(unchanged_totals.unionByName(recomputed_totals).hint("rebalance"))


def _append_new_lines(table: Table, lines: DataFrame, first_delivery: date) -> int:
    deduplicated = latest_per_key(
        lines.selectExpr(*table.columns), ["line_id"], ["delivered_on"]
    )
    return table.append(
        anti_join(deduplicated, table.read(since=first_delivery), ["line_id"])
    )["inserted"]


def _aggregate_by_week(accepted: DataFrame, late: DataFrame) -> DataFrame:
    lines = accepted.selectExpr(
        "delivered_on", "order_dt", "revenue", "true AS in_time"
    ).union(
        late.selectExpr(
            "delivered_on", "order_dt", "NULL AS revenue", "false AS in_time"
        )
    )
    return lines.groupBy(
        "delivered_on", trunc("order_dt", "week").alias("week_start")
    ).agg(
        F.max("order_dt").alias("latest_order_dt"),
        count_if("in_time").alias("accepted_lines"),
        count_if(~col("in_time")).alias("late_lines"),
        total("revenue").alias("revenue"),
    )


def _compute_lateness_cutoffs(weeks: DataFrame, lines: DataFrame) -> dict[date, date]:
    """Return the earliest acceptable order date for each delivery in ``lines``.

    Collects one row per delivery day to the driver.
    """
    existing_dates = weeks.selectExpr(
        "delivered_on", "latest_order_dt AS order_dt", "false AS arriving"
    )
    dates = existing_dates.unionByName(
        lines.selectExpr("delivered_on", "order_dt", "true AS arriving")
    )
    deliveries = (
        dates.groupBy("delivered_on")
        .agg(F.max("order_dt"), F.max("arriving"))
        .collect()
    )
    cutoffs, max_order_dt = {}, date.min
    for day, latest_order_dt, is_incoming in sorted(deliveries):
        if is_incoming:
            cutoffs[day] = subtract_days(max_order_dt, ALLOWED_DAYS_LATE)
        max_order_dt = max(max_order_dt, latest_order_dt)
    return cutoffs


def get_weekly_totals(warehouse: Warehouse) -> DataFrame:
    """Return accepted and late line counts and accepted revenue per week. Weeks start on Monday."""
    weeks = warehouse.table("weeks_by_delivery", WEEKS_BY_DELIVERY).read()
    return weeks.groupBy("week_start").agg(
        F.sum("accepted_lines").alias("accepted_lines"),
        F.sum("late_lines").alias("late_lines"),
        total("revenue").alias("revenue"),
    )
