"""Queries and integrity checks for the SCD Type 2 product history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    struct,
    when,
)

from layered_mart.functions.values import is_current_version, matching_labels
from layered_mart.operators.lookup import join_lookup
from layered_mart.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from layered_mart.operators.timeline import with_valid_version

_PRODUCT_KEY = ["product_src_id"]
_VERSION_ORDER = ["start_dt", "product_id"]


def find_history_violations(versions: DataFrame) -> DataFrame:
    """Return one row per version and violated rule. The result is empty for a valid history.

    Overlaps and gaps are measured against the latest end date of the preceding versions, excluding
    versions with an invalid date range.
    """
    start, end = col("start_dt"), col("end_dt")
    versions = versions.select(
        "product_id", *_PRODUCT_KEY, "start_dt", "end_dt", "is_active"
    )
    product_stats = versions.groupBy(*_PRODUCT_KEY).agg(
        count_if(is_current_version()).alias("open_versions"),
        F.max("product_id").alias("newest_id"),
    )
    with_coverage = with_running_aggregates(
        versions,
        _PRODUCT_KEY,
        _VERSION_ORDER,
        covered_until=running_max(when(end >= start, end)),
    )
    days_since_prior_end = when(end >= start, datediff(start, "covered_until"))
    rules = {
        "no_end": end.isNull(),
        "inverted": end < start,
        "flag": end.isNotNull()
        & (col("is_active") != when(is_current_version(), "Y").otherwise("N")),
        "several_open": is_current_version() & (col("open_versions") > 1),
        "none_open": (col("open_versions") == 0)
        & (col("product_id") == col("newest_id")),
        "overlap": days_since_prior_end <= 0,
        "gap": days_since_prior_end > 1,
    }
    joined = join_lookup(with_coverage, product_stats, _PRODUCT_KEY)
    return joined.select(
        "product_id", *_PRODUCT_KEY, explode(matching_labels(rules)).alias("rule_name")
    )


def get_version_changes(versions: DataFrame) -> DataFrame:
    """Return each version with its ``recency`` rank within the product and its changes from the previous version."""
    output_columns = (
        "product_category",
        "supplier_id",
        "start_dt",
        "end_dt",
        "is_active",
    )
    version_struct = struct(*_VERSION_ORDER, "product_category", "supplier_id")
    versions = versions.select("product_id", *_PRODUCT_KEY, *output_columns)
    versions = with_running_aggregates(
        versions,
        _PRODUCT_KEY,
        [desc(name) for name in _VERSION_ORDER],
        newer=running_sum(lit(1)),
    )
    versions = with_running_aggregates(
        versions, _PRODUCT_KEY, _VERSION_ORDER, previous=running_max(version_struct)
    )
    category_changed = col("product_category") != col("previous.product_category")
    supplier_changed = col("supplier_id") != col("previous.supplier_id")
    change_type = (
        when(col("previous").isNull(), "first")
        .when(category_changed & supplier_changed, "both")
        .when(category_changed, "category")
        .when(supplier_changed, "supplier")
        .otherwise("none")
    )
    return versions.select(
        "product_id",
        *_PRODUCT_KEY,
        (coalesce("newer", lit(0)) + 1).cast("int").alias("recency"),
        *output_columns,
        col("previous.product_category").alias("previous_category"),
        col("previous.supplier_id").alias("previous_supplier_id"),
        change_type.alias("changed"),
    )


def get_versions_as_of_order_date(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the product version valid on each core fact's order date (a point-in-time join).

    If multiple versions are valid, the one with the latest start date is used, with ties going to the highest id.
    """
    facts = facts.select("transaction_id", "order_dt", "product_id")
    with_natural_key = join_lookup(
        facts, versions.select("product_id", *_PRODUCT_KEY), ["product_id"]
    )
    resolved = with_valid_version(
        with_natural_key,
        versions,
        *_PRODUCT_KEY,
        "order_dt",
        struct(*_VERSION_ORDER, "product_category"),
    )
    outcome = (
        when(col("product_src_id").isNull(), "unknown_product")
        .when(col("valid").isNull(), "no_version")
        .when(col("valid.product_id") == col("product_id"), "same")
        .otherwise("rekeyed")
    )
    return resolved.select(
        *facts.columns,
        col("valid.product_id").alias("valid_product_id"),
        col("valid.product_category").alias("valid_category"),
        outcome.alias("outcome"),
    )
