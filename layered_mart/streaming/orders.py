"""Incrementally maintain orders and daily totals from feed lines that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from layered_mart.functions.values import all_not_null, sum_amounts
from layered_mart.operators.dedupe import latest_per_key
from layered_mart.plans.increments import AMENDABLE, ORDER_KEY
from layered_mart.plans.upsert import UpsertBatch, upsert_batch, upsert_into
from layered_mart.plans.warehouse import Run
from layered_mart.schemas import (
    MONEY,
    MONEY_TOTAL,
    TableLayout,
    by_quarter,
    sales_columns,
)
from layered_mart.sources.feeds import GLOBAL, ORDER_KEY_COLUMNS, to_source_schema

SOURCE_COLUMNS = sales_columns(*GLOBAL.stored_places)
STREAMED_SOURCE = by_quarter(
    {**SOURCE_COLUMNS, "first_line_id": "bigint", "last_line_id": "bigint"}
)

_ORDER_KEY_SCHEMA = {"source_entity": "string", "order_src_id": "bigint"}
_ORDER_VALUES_SCHEMA = {
    "line_id": "bigint",
    "order_dt": "date",
    "revenue": MONEY,
    "profit": MONEY,
}
COUNTED_ORDERS = by_quarter({**_ORDER_KEY_SCHEMA, **_ORDER_VALUES_SCHEMA})
DAILY_TOTALS = TableLayout(
    {
        "source_entity": "string",
        "order_dt": "date",
        "orders": "bigint",
        "revenue": MONEY_TOTAL,
        "profit": MONEY_TOTAL,
    }
)


def upsert_source(run: Run, lines: DataFrame) -> None:
    """Upsert international feed lines into ``streamed_source_global``, with no lateness cutoff.

    The date and amounts come from an order's last line and all other columns from its first. The
    table stores both line IDs to determine which columns, if any, an incoming line should update.
    """
    table = run.table("streamed_source_global", STREAMED_SOURCE)
    non_amendable_columns = [
        name for name in SOURCE_COLUMNS if name not in (*ORDER_KEY, *AMENDABLE)
    ]
    orders = (
        to_source_schema(GLOBAL, lines)
        .filter(all_not_null(ORDER_KEY_COLUMNS))
        .groupBy(*ORDER_KEY)
        .agg(
            F.min(
                struct(col("line_id").alias("first_line_id"), *non_amendable_columns)
            ).alias("first"),
            F.max(struct(col("line_id").alias("last_line_id"), *AMENDABLE)).alias(
                "last"
            ),
        )
        .select(*ORDER_KEY, "first.*", "last.*")
    )
    update_conditions = {
        **dict.fromkeys(
            ("first_line_id", *non_amendable_columns),
            "_new_first_line_id < first_line_id",
        ),
        **dict.fromkeys(
            ("last_line_id", *AMENDABLE), "_new_last_line_id > last_line_id"
        ),
    }
    with run.step("stream_source_global") as step:
        counts = upsert_into(table, orders, ORDER_KEY, update_conditions, mark=run.mark)
        step.rows = counts["inserted"] + counts["updated"]


def update_daily_totals(run: Run, lines: DataFrame) -> None:
    """Add conformed lines to ``daily_totals``, retracting the old values of amended or redated orders.

    The totals are updated first, using the previous state of ``counted_orders``, which is then upserted.
    """
    counted_orders = run.table("counted_orders", COUNTED_ORDERS)
    totals = run.table("daily_totals", DAILY_TOTALS)
    key = list(_ORDER_KEY_SCHEMA)
    with run.step("stream_daily_totals") as step:
        valid_lines = lines.filter(all_not_null(ORDER_KEY_COLUMNS)).select(
            *counted_orders.columns
        )
        batch = UpsertBatch.stage(
            step.scratch, latest_per_key(valid_lines, key, ["line_id"]), key
        )
        existing_orders = batch.candidates_in(counted_orders).selectExpr(
            *key, *(f"{name} AS old_{name}" for name in _ORDER_VALUES_SCHEMA)
        )
        changed_orders = batch.rows.join(existing_orders, key, "left").filter(
            "old_line_id IS NULL OR line_id > old_line_id"
        )
        deltas = changed_orders.selectExpr(
            "source_entity",
            """stack(2, order_dt, 1L, revenue, profit, old_order_dt, -1L, -old_revenue, -old_profit)
               AS (order_dt, orders, revenue, profit)""",
        ).filter("order_dt IS NOT NULL")
        updated_totals = (
            totals.read().unionByName(deltas).groupBy("source_entity", "order_dt")
        )
        updated_totals = updated_totals.agg(
            F.sum("orders").alias("orders"), *sum_amounts("revenue", "profit")
        )
        totals.replace(updated_totals.filter("orders > 0"), mark=run.mark)
        update_conditions = dict.fromkeys(
            _ORDER_VALUES_SCHEMA, "_new_line_id > line_id"
        )
        counts = upsert_batch(
            step.scratch, counted_orders, batch, update_conditions, mark=run.mark
        )
        step.rows = counts["inserted"] + counts["updated"]
