"""Reconciliation checks across the feeds, core facts and mart facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from layered_mart.functions.dates import start_of_day, trunc_to_quarter
from layered_mart.functions.values import (
    any_column_differs,
    row_count,
    sql_literal,
    total,
)
from layered_mart.operators.dedupe import latest_per_key
from layered_mart.operators.lookup import join_lookup
from layered_mart.schemas import (
    DIMENSION_KEYS,
    FACT_KEY,
    LOW_DATE,
    MEASURE_COLUMNS,
    MONEY_TOTAL,
    ORDER_QUARTER,
)
from layered_mart.sources.feeds import union_all


def is_pending(mart_facts: DataFrame) -> Column:
    """Return a predicate for core facts at or after the mart watermark, which the next merge will pick up."""
    watermark = mart_facts.agg(F.max("insert_dt")).first()[0] or start_of_day(LOW_DATE)
    return expr(f"insert_dt IS NOT NULL AND insert_dt >= {sql_literal(watermark)}")


def find_missing_in_mart(
    core_facts: DataFrame, mart_facts: DataFrame, key: Sequence[str] = FACT_KEY
) -> DataFrame:
    """Return core facts missing from the mart. Those that are not ``pending`` need a backfill or a repair."""
    facts = core_facts.select("transaction_id", *key, "insert_dt")
    missing = join_lookup(facts, mart_facts.select(*key).distinct(), key, "left_anti")
    return missing.select(*key, is_pending(mart_facts).alias("pending"))


def find_redated_orders(core_facts: DataFrame) -> DataFrame:
    """Return orders with core facts on multiple dates, and the revenue double-counted by their stale facts."""
    orders = core_facts.groupBy("source_entity", "order_id").agg(
        row_count().alias("fact_rows"),
        F.min("order_dt").alias("first_order_dt"),
        F.max("order_dt").alias("last_order_dt"),
        (F.sum("revenue") - max_by("revenue", "transaction_id"))
        .cast(MONEY_TOTAL)
        .alias("stale_revenue"),
    )
    return orders.filter("first_order_dt < last_order_dt")


def find_mart_drift(
    core_facts: DataFrame, mart_facts: DataFrame, key: Sequence[str] = FACT_KEY
) -> DataFrame:
    """Return mart facts that have no matching core fact, or differ from it in dimension keys or measures."""
    compare_columns = sorted((*DIMENSION_KEYS, *MEASURE_COLUMNS))
    latest_core = latest_per_key(core_facts, key, ["transaction_id"]).selectExpr(
        *key, "transaction_id", *(f"{name} AS core_{name}" for name in compare_columns)
    )
    joined = join_lookup(
        mart_facts.select("fact_id", *key, *compare_columns), latest_core, key
    )
    in_core = col("transaction_id").isNotNull()
    differing_columns = concat_ws(
        ",",
        *(when(any_column_differs([name], "core_"), name) for name in compare_columns),
    )
    return joined.filter(
        ~in_core | any_column_differs(compare_columns, "core_")
    ).select(
        "fact_id",
        *key,
        when(in_core, "differs").otherwise("not_in_core").alias("finding"),
        when(in_core, differing_columns).alias("differing_columns"),
        (col("core_revenue") - col("revenue")).alias("revenue_gap"),
    )


def preview_merge_by_quarter(core_facts: DataFrame, mart_facts: DataFrame) -> DataFrame:
    """Summarize the facts and revenue the next mart merge would insert, update or skip, by source and quarter."""
    measures = struct(*MEASURE_COLUMNS)
    pending = core_facts.filter(is_pending(mart_facts)).select(
        "transaction_id", "source_entity", *FACT_KEY, *MEASURE_COLUMNS
    )
    existing = mart_facts.select("fact_id", *FACT_KEY, *MEASURE_COLUMNS)
    matched = join_lookup(
        existing, pending.select(*FACT_KEY).distinct(), FACT_KEY, "left_semi"
    )
    # All mart rows for a key equal the core fact if both their minimum and maximum do.
    measure_bounds = matched.groupBy(*FACT_KEY).agg(
        F.min(measures).alias("lowest"), F.max(measures).alias("highest")
    )
    action = (
        when(col("lowest").isNull(), "insert")
        .when((col("lowest") == measures) & (col("highest") == measures), "noop")
        .otherwise("update")
    )
    return (
        join_lookup(pending, measure_bounds, FACT_KEY)
        .groupBy(
            "source_entity",
            trunc_to_quarter().alias(ORDER_QUARTER),
            action.alias("load_action"),
        )
        .agg(row_count().alias("fact_rows"), total("revenue").alias("revenue"))
    )


def reconcile_layers(
    feed_orders: DataFrame, core_facts: DataFrame, mart_facts: DataFrame
) -> DataFrame:
    """Compare row counts and revenue across the feed, core and mart layers, by source and quarter."""
    layers = {"feed": feed_orders, "core": core_facts, "mart": mart_facts}
    count_aliases = {"feed": "feed_orders", "core": "core_rows", "mart": "mart_rows"}
    combined = union_all(
        sales.select(
            "source_entity",
            trunc_to_quarter().alias(ORDER_QUARTER),
            "revenue",
            lit(layer).alias("layer"),
        )
        for layer, sales in layers.items()
    )
    return combined.groupBy("source_entity", ORDER_QUARTER).agg(
        *(
            count_if(col("layer") == layer).alias(name)
            for layer, name in count_aliases.items()
        ),
        *(
            total(when(col("layer") == layer, col("revenue"))).alias(f"{layer}_revenue")
            for layer in layers
        ),
    )
