"""Supplier data quality checks for label collisions and spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from layered_mart.functions.text import folded
from layered_mart.functions.values import all_not_null, row_count, supplier_label
from layered_mart.operators.lookup import join_lookup
from layered_mart.schemas import SUPPLIER_NATURAL_KEY
from layered_mart.storage.scratch import materialize


def find_label_collisions(sales: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return distinct suppliers that share a 'name-country' label, such as ('A-B', 'C') and ('A', 'B-C')."""
    incoming = sales.selectExpr(
        *SUPPLIER_NATURAL_KEY, "CAST(NULL AS BIGINT) AS supplier_id", "1 AS feed_rows"
    )
    existing = suppliers.selectExpr(
        *SUPPLIER_NATURAL_KEY, "supplier_id", "0 AS feed_rows"
    )
    by_key = (
        incoming.unionByName(existing)
        .filter(all_not_null(SUPPLIER_NATURAL_KEY))
        .groupBy(*SUPPLIER_NATURAL_KEY)
    )
    by_key = by_key.agg(
        F.max("supplier_id").alias("supplier_id"), F.sum("feed_rows").alias("feed_rows")
    )
    # A label can only be split at its hyphens, so few keys share one and window partitions stay small.
    suppliers_per_label = row_count().over(Window.partitionBy("supplier_src_id"))
    labelled = by_key.select(supplier_label().alias("supplier_src_id"), "*")
    return (
        labelled.withColumn("_sharing", suppliers_per_label)
        .filter("_sharing > 1")
        .drop("_sharing")
    )


def find_spelling_variants(sales: DataFrame) -> DataFrame:
    """Map spellings that differ only in case, surrounding spaces or Unicode form to the most frequent variant."""
    normalised_key = [f"folded_{name}" for name in SUPPLIER_NATURAL_KEY]
    counts = (
        sales.filter(all_not_null(SUPPLIER_NATURAL_KEY))
        .groupBy(*SUPPLIER_NATURAL_KEY)
        .agg(row_count().alias("feed_rows"))
    )
    spellings = materialize(
        counts.withColumns(dict(zip(normalised_key, map(folded, SUPPLIER_NATURAL_KEY))))
    ).rows
    most_frequent = F.min(struct(-col("feed_rows"), *SUPPLIER_NATURAL_KEY))
    preferred = spellings.groupBy(*normalised_key).agg(
        most_frequent.alias("best"), row_count().alias("spellings")
    )
    return join_lookup(
        spellings, preferred.filter("spellings > 1"), normalised_key, "inner"
    ).selectExpr(
        *SUPPLIER_NATURAL_KEY,
        "feed_rows",
        "best.supplier_name AS preferred_name",
        "best.supplier_country AS preferred_country",
    )
