"""Data quality checks on raw feed lines before they are loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    char_length,
    col,
    count_distinct,
    expr,
    lit,
    when,
)

from layered_mart.functions.values import (
    all_not_null,
    rating_in_range,
    row_count,
    supplier_label,
)
from layered_mart.operators.dedupe import latest_per_key
from layered_mart.schemas import OPTIONAL_FILE_COLUMNS, TEXT_LIMITS
from layered_mart.sources.feeds import (
    ORDER_KEY_COLUMNS,
    Feed,
    conform,
    get_latest_orders,
    union_all,
)


def deduplicate_lines(feed: Feed, lines: DataFrame) -> DataFrame:
    """Deduplicate lines on the feed's file columns, adding the first line id and the number of copies."""
    grouped = lines.groupBy(*feed.file_columns)
    deduplicated = grouped.agg(
        F.min("line_id").alias("first_line_id"), row_count().alias("copies")
    )
    return deduplicated.select("first_line_id", *feed.file_columns, "copies")


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return each order's last line in full, regardless of order date, with the order's distinct line count."""
    keyed_lines = lines.filter("order_src_id IS NOT NULL")
    counts = keyed_lines.groupBy("order_src_id").agg(
        count_distinct("line_id").alias("line_count")
    )
    latest_lines = latest_per_key(keyed_lines, ["order_src_id"], ["line_id"])
    return latest_lines.join(counts, "order_src_id").select(
        *lines.columns, "line_count"
    )


def find_key_conflicts(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return orders with conflicting variants within one delivery, which would make an upsert ambiguous."""
    order_key = ("source_entity", "delivered_on", "order_src_id")

    def get_variants(feed: Feed, lines: DataFrame) -> DataFrame:
        grouped = lines.filter("order_src_id IS NOT NULL").groupBy(
            "delivered_on", *feed.file_columns
        )
        line_ranges = grouped.agg(
            F.min("line_id").alias("first"), F.max("line_id").alias("last")
        )
        return line_ranges.withColumn("source_entity", lit(feed.entity)).select(
            *order_key, "first", "last"
        )

    orders = union_all(
        get_variants(feed, lines) for feed, lines in feeds.items()
    ).groupBy(*order_key)
    return orders.agg(
        row_count().alias("variants"),
        F.min("first").alias("first_line_id"),
        F.max("last").alias("last_line_id"),
    ).filter("variants > 1")


def count_missing_values(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count nulls per delivery and column, and flag the columns that the warehouse requires."""

    def count_nulls(feed: Feed, lines: DataFrame) -> DataFrame:
        columns = list(feed.file_columns)
        counts = lines.groupBy("delivered_on").agg(
            row_count().alias("total_rows"),
            *(expr(f"count_if({name} IS NULL) AS {name}") for name in columns),
        )
        return counts.unpivot(
            ["delivered_on", "total_rows"], columns, "column_name", "null_rows"
        ).select(
            lit(feed.entity).alias("source_entity"),
            "delivered_on",
            "column_name",
            (~col("column_name").isin(*OPTIONAL_FILE_COLUMNS)).alias("required"),
            "total_rows",
            "null_rows",
        )

    return union_all(count_nulls(feed, lines) for feed, lines in feeds.items())


def find_limit_violations(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each line's rating range and string length violations, with the offending rating or length."""

    def check_limits(feed: Feed, lines: DataFrame) -> DataFrame:
        lines = lines.withColumn("supplier_src_id", supplier_label())
        lengths = {
            name: char_length(name) for name in lines.columns if name in TEXT_LIMITS
        }
        violations = {
            name: when(length > TEXT_LIMITS[name], length)
            for name, length in lengths.items()
        }
        violations["supplier_rating"] = when(~rating_in_range(), col("supplier_rating"))
        checked_lines = lines.select(
            lit(feed.entity).alias("source_entity"),
            "line_id",
            *(
                violation.cast("decimal(12,1)").alias(name)
                for name, violation in violations.items()
            ),
        )
        invalid_lines = checked_lines.dropna(how="all", subset=list(violations))
        return invalid_lines.unpivot(
            ["source_entity", "line_id"], list(violations), "column_name", "measured"
        )

    return (
        union_all(check_limits(feed, lines) for feed, lines in feeds.items())
        .filter("measured IS NOT NULL")
        .distinct()
    )


def find_shared_order_ids(local_lines: DataFrame, global_lines: DataFrame) -> DataFrame:
    """Return order ids present in both feeds. If the dates also match, the fact keys collide and only one can load."""
    feed_orders = [
        get_latest_orders(lines).selectExpr(
            "order_src_id",
            f"order_dt AS {prefix}_order_dt",
            f"revenue AS {prefix}_revenue",
        )
        for prefix, lines in (("local", local_lines), ("global", global_lines))
    ]
    return (
        feed_orders[0]
        .join(feed_orders[1], "order_src_id")
        .select(
            "order_src_id",
            "local_order_dt",
            "global_order_dt",
            "local_revenue",
            "global_revenue",
        )
        .withColumn("same_fact_key", col("local_order_dt") == col("global_order_dt"))
    )


def find_late_orders(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return late-arriving orders dropped at the source (before the watermark) or the clean layer (equal to it)."""
    delivery_key = ["source_entity", "delivered_on"]
    lines = conform(feeds).filter(all_not_null(ORDER_KEY_COLUMNS))
    orders = latest_per_key(lines, [*delivery_key, "order_src_id"], ["line_id"])
    # Each window partition and the broadcast table contain at most one row per feed and calendar day.
    preceding_window = (
        Window.partitionBy("source_entity")
        .orderBy("delivered_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_delivery = F.min("delivered_on").over(
        Window.partitionBy("source_entity", "order_src_id")
    )
    max_order_dates = orders.groupBy(*delivery_key).agg(
        F.max("order_dt").alias("newest")
    )
    watermarks = max_order_dates.select(
        *delivery_key, F.max("newest").over(preceding_window).alias("watermark")
    )
    enriched = orders.withColumn("seen_before", first_delivery < col("delivered_on"))
    enriched = enriched.join(broadcast(watermarks), delivery_key)
    return enriched.filter("order_dt <= watermark").selectExpr(
        *delivery_key,
        *ORDER_KEY_COLUMNS,
        "watermark",
        "datediff(watermark, order_dt) AS days_late",
        "IF(order_dt < watermark, 'source', 'clean') AS stopped_at",
        "seen_before",
        "revenue",
    )
