"""Supplier scorecards and groups of suppliers linked by shared products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit

from layered_mart.functions.values import row_count, total
from layered_mart.operators.components import find_connected_components
from layered_mart.operators.lookup import join_lookup
from layered_mart.operators.running import with_rank
from layered_mart.schemas import SUPPLIER_NATURAL_KEY
from layered_mart.storage.scratch import materialize


def build_scorecard(facts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute each supplier's distinct buyers, returns, revenue, profit and profit rank within its country."""
    sales = facts.groupBy("supplier_id").agg(
        row_count().alias("fact_rows"),
        count_if(col("revenue") < 0).alias("return_rows"),
        count_distinct("buyer_id").alias("buyers"),
        total("revenue").alias("revenue"),
        total("profit").alias("profit"),
    )
    scorecard = suppliers.select(
        "supplier_id", *SUPPLIER_NATURAL_KEY, "supplier_rating"
    ).join(sales, "supplier_id", "left")
    scorecard = materialize(scorecard.fillna(0, sales.columns[1:])).rows
    return with_rank(scorecard, ["supplier_country"], "profit", "profit_rank")


def group_linked_suppliers(
    product_versions: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Group suppliers that are linked, directly or transitively, by having supplied the same product.

    Each supplier of a product gets an edge only to the product's lowest supplier ID (its anchor),
    which yields the same connected components as linking all pairs.
    """
    supplier_ids = suppliers.select("supplier_id")
    product_versions = product_versions.select(
        "product_id", "product_src_id", "supplier_id"
    )
    product_suppliers = join_lookup(
        product_versions, supplier_ids, ["supplier_id"], "left_semi"
    )
    anchors = product_suppliers.groupBy("product_src_id").agg(
        F.min("supplier_id").alias("anchor_id")
    )
    components = find_connected_components(
        join_lookup(product_suppliers, anchors, ["product_src_id"], "inner").select(
            "supplier_id", "anchor_id"
        )
    )
    # All suppliers of a product share a group, so counting it only at its anchor avoids double counting.
    product_counts = anchors.groupBy(col("anchor_id").alias("supplier_id")).agg(
        row_count().alias("products")
    )
    supplier_groups = supplier_ids.join(
        components.withColumnRenamed("node", "supplier_id"), "supplier_id", "left"
    ).select("supplier_id", coalesce("root", "supplier_id").alias("group_id"))
    by_group = supplier_groups.join(product_counts, "supplier_id", "left").groupBy(
        "group_id"
    )
    group_sizes = by_group.agg(
        row_count().alias("group_size"),
        coalesce(F.sum("products"), lit(0)).alias("group_products"),
    )
    return join_lookup(supplier_groups, group_sizes, ["group_id"]).select(
        "supplier_id", "group_id", "group_size", "group_products"
    )
