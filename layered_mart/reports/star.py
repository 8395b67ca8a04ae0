"""Exact reports on the star schema.

Where possible, facts are pre-aggregated by dimension key before joining a dimension, so a skewed
buyer, product or geo key is reduced to one row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    grouping,
    lag,
    lead,
    lit,
    sequence,
    trunc,
    when,
    year,
)

from layered_mart.functions.dates import calendar_months_between, trunc_to_quarter
from layered_mart.functions.values import (
    is_current_version,
    safe_divide,
    row_count,
    total,
    sum_amounts,
)
from layered_mart.operators.dedupe import latest_per_key, top_n_per_group
from layered_mart.operators.lookup import Lookup, join_lookup, join_lookups
from layered_mart.schemas import (
    FACT_KEY,
    MEASURE_COLUMNS,
    MONEY_TOTAL,
    NOT_AVAILABLE,
    ORDER_QUARTER,
)

# Attributes of each dimension to include in the wide table.
WIDE_ATTRIBUTES = {
    "product": ("product_name", "product_category"),
    "supplier": ("supplier_name", "supplier_country", "supplier_rating"),
    "buyer": ("buyer_name", "buyer_country"),
    "branch": ("branch_name", "branch_region"),
    "geo": ("country", "city"),
    "time": ("cal_year", "cal_month", "iso_week"),
}


def _count_fact_rows() -> Column:
    return row_count().alias("fact_rows")


def denormalize_facts(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Join mart facts to the attributes of all six dimensions. Unmatched keys get null attributes."""
    fact_cols = ("fact_id", *FACT_KEY, "source_entity", *MEASURE_COLUMNS)
    lookups = [
        Lookup(dimensions[name].select(f"{name}_id", *attributes), [f"{name}_id"])
        for name, attributes in WIDE_ATTRIBUTES.items()
    ]
    joined = join_lookups(
        facts.select(*fact_cols, *(lookup.on[0] for lookup in lookups)), lookups
    )
    return joined.select(
        *fact_cols,
        *(name for attributes in WIDE_ATTRIBUTES.values() for name in attributes),
    )


def revenue_by_quarter_and_category(
    facts: DataFrame, time_dim: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate revenue, cost, profit and margin by calendar quarter, source and category. Unmatched keys group as null."""
    amount_cols = ("revenue", "product_cost", "profit")
    enriched = join_lookups(
        facts.select("fact_id", "source_entity", "time_id", "product_id", *amount_cols),
        [
            Lookup(time_dim.select("time_id", "cal_year", "cal_quarter"), ["time_id"]),
            Lookup(products.select("product_id", "product_category"), ["product_id"]),
        ],
    )
    grouped = enriched.groupBy(
        "cal_year", "cal_quarter", "source_entity", "product_category"
    )
    return grouped.agg(_count_fact_rows(), *sum_amounts(*amount_cols)).withColumn(
        "margin", safe_divide("profit", "revenue")
    )


def daily_sales(facts: DataFrame) -> DataFrame:
    """Aggregate fact count, revenue and profit by day and source."""
    by_day = facts.groupBy(
        "order_dt", "source_entity", trunc_to_quarter().alias(ORDER_QUARTER)
    )
    return by_day.agg(_count_fact_rows(), *sum_amounts("revenue", "profit"))


def sales_by_geo(facts: DataFrame, geo_dim: DataFrame) -> DataFrame:
    """Aggregate yearly sales and distinct buyers by city, with country subtotals and a yearly total."""
    sales = facts.select(
        "fact_id",
        year("order_dt").alias("order_year"),
        "geo_id",
        "buyer_id",
        "revenue",
        "profit",
    )
    enriched = join_lookup(
        sales, geo_dim.select("geo_id", "country", "city"), ["geo_id"]
    ).fillna(NOT_AVAILABLE)
    group_cols = ["order_year", "country", "city"]
    by_buyer = enriched.groupBy(*group_cols, "buyer_id").agg(
        _count_fact_rows(), *sum_amounts("revenue", "profit")
    )
    geo_level = (
        when(grouping("country") == 1, "total")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    rollup = by_buyer.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        geo_level.alias("geo_level"),
        F.sum("fact_rows").alias("fact_rows"),
        count_distinct("buyer_id").alias("buyers"),
        *sum_amounts("revenue", "profit"),
    )
    return rollup.select(
        "order_year",
        "geo_level",
        "country",
        "city",
        "fact_rows",
        "buyers",
        "revenue",
        "profit",
    )


def top_products(
    facts: DataFrame, product_versions: DataFrame, n: int = 10
) -> DataFrame:
    """Return each quarter's top ``n`` products by revenue across all versions, with their share of quarterly revenue."""
    by_version = facts.groupBy(
        trunc_to_quarter().alias(ORDER_QUARTER), "product_id"
    ).agg(*sum_amounts("revenue"))
    matched = join_lookup(
        by_version,
        product_versions.select("product_id", "product_src_id"),
        ["product_id"],
        "inner",
    )
    by_product = matched.groupBy(ORDER_QUARTER, "product_src_id").agg(
        *sum_amounts("revenue")
    )
    by_quarter = matched.groupBy(ORDER_QUARTER).agg(
        total("revenue").alias("quarter_revenue")
    )
    order_by = [desc("revenue"), asc("product_src_id")]
    top_n = top_n_per_group(by_product, [ORDER_QUARTER], order_by, n, "revenue_rank")
    share = safe_divide("revenue", "quarter_revenue").alias("revenue_share")
    return top_n.join(by_quarter, ORDER_QUARTER).select(
        ORDER_QUARTER, "revenue_rank", "product_src_id", "revenue", share
    )


def branch_growth(facts: DataFrame) -> DataFrame:
    """Return monthly, prior-month, prior-year and year-to-date revenue per branch, from its first sale to its last."""
    branch_window = Window.partitionBy("branch_id").orderBy("order_month")
    by_month = facts.groupBy(
        "branch_id", trunc("order_dt", "month").alias("order_month")
    ).agg(*sum_amounts("revenue"))
    # Fill gaps: each month with sales also generates zero-revenue rows up to the next month with sales.
    months_to_next_sale = calendar_months_between(
        "order_month", lead("order_month").over(branch_window)
    )
    spans = by_month.withColumn("span", coalesce(months_to_next_sale, lit(1)))
    gap_filled = spans.withColumn(
        "offset", explode(sequence(lit(0), col("span") - 1))
    ).select(
        "branch_id",
        add_months("order_month", "offset").alias("order_month"),
        when(col("offset") == 0, col("revenue"))
        .otherwise(0)
        .cast(MONEY_TOTAL)
        .alias("revenue"),
    )
    ytd_window = Window.partitionBy("branch_id", year("order_month")).orderBy(
        "order_month"
    )
    return gap_filled.withColumns(
        {
            "prior_month_revenue": lag("revenue", 1).over(branch_window),
            "prior_year_revenue": lag("revenue", 12).over(branch_window),
            "year_to_date_revenue": F.sum("revenue").over(ytd_window).cast(MONEY_TOTAL),
        }
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Return quarterly active buyers, revenue and retention for cohorts defined by the quarter of the first order."""
    activity = facts.groupBy("buyer_id", trunc_to_quarter().alias(ORDER_QUARTER)).agg(
        *sum_amounts("revenue")
    )
    activity = activity.withColumn(
        "cohort_quarter", F.min(ORDER_QUARTER).over(Window.partitionBy("buyer_id"))
    )
    quarters_since = (
        (calendar_months_between("cohort_quarter", ORDER_QUARTER) / 3)
        .cast("int")
        .alias("quarters_since")
    )
    cohorts = activity.groupBy("cohort_quarter", quarters_since).agg(
        row_count().alias("active_buyers"), *sum_amounts("revenue")
    )
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_quarter"))
    return cohorts.withColumn("retention", safe_divide("active_buyers", cohort_size))


def restated_categories(facts: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Aggregate yearly revenue by each fact's recorded category and its product's current category."""
    order_year = year("order_dt").alias("order_year")
    by_version = facts.groupBy(order_year, "product_id").agg(
        _count_fact_rows(), *sum_amounts("revenue")
    )
    recorded = product_versions.selectExpr(
        "product_id", "product_src_id", "product_category AS recorded_category"
    )
    current = latest_per_key(
        product_versions.filter(is_current_version()),
        ["product_src_id"],
        ["product_id"],
    )
    categories = join_lookup(
        recorded,
        current.select("product_src_id", "product_category"),
        ["product_src_id"],
    )
    current_category = coalesce("product_category", "recorded_category").alias(
        "current_category"
    )
    grouped = by_version.join(categories, "product_id").groupBy(
        "order_year", "recorded_category", current_category
    )
    product_count = count_distinct("product_src_id").alias("products")
    return grouped.agg(
        product_count, F.sum("fact_rows").alias("fact_rows"), *sum_amounts("revenue")
    )
