"""Reports, estimates and models built on the archived star schema and feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from layered_mart.jobs.context import create_warehouse, create_run_from_archive
from layered_mart.reports import costs, estimates, forecast, segments, star, suppliers
from layered_mart.schemas import REQUIRED_IDS, by_quarter
from layered_mart.sources.archive import Archive
from layered_mart.sources.feeds import GLOBAL, conform, get_latest_orders


def star_revenue_by_quarter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost, profit and margin by quarter, source and product category."""
    archive = Archive(spark, data_dir)
    return star.revenue_by_quarter_and_category(
        *archive.tables("mart_fact", "core_time", "core_product")
    )


def star_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a denormalized table of the mart facts and all six dimensions, partitioned by quarter."""
    archive = Archive(spark, data_dir)
    warehouse = create_warehouse(spark)
    wide_sales = star.denormalize_facts(
        archive.table("mart_fact"), archive.dimensions()
    )
    warehouse.table("wide_sales", by_quarter(dict(wide_sales.dtypes))).replace(
        wide_sales
    )
    return warehouse.read("wide_sales")


def quarter_range_extract(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 2, 15),
    last: date = date(2023, 8, 14),
) -> DataFrame:
    """Partition the core facts by quarter, and aggregate daily sales for a date range from the overlapping partitions."""
    fact_table = create_run_from_archive(Archive(spark, data_dir), "core_fact").table(
        "core_fact"
    )
    return star.daily_sales(fact_table.read_dated(first, last))


def geo_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly sales and buyers by city, by country and overall."""
    return star.sales_by_geo(*Archive(spark, data_dir).tables("mart_fact", "core_geo"))


def top_products_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each quarter."""
    return star.top_products(
        *Archive(spark, data_dir).tables("mart_fact", "core_product")
    )


def branch_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per branch, with month-over-month, year-over-year and year-to-date figures."""
    return star.branch_growth(Archive(spark, data_dir).table("mart_fact"))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly buyer retention, with cohorts defined by the quarter of the first order."""
    return star.cohort_retention(Archive(spark, data_dir).table("mart_fact"))


def category_revenue_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how historical revenue shifts between categories when restated under each product's current category."""
    return star.restated_categories(
        *Archive(spark, data_dir).tables("mart_fact", "core_product")
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's reach, returns, revenue and profit, ranked within its country."""
    return suppliers.build_scorecard(
        *Archive(spark, data_dir).tables("mart_fact", "core_supplier")
    )


def supplier_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of suppliers, linked by products that moved between them."""
    return suppliers.group_linked_suppliers(
        *Archive(spark, data_dir).tables("core_product", "core_supplier")
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store buyer sketches per country and quarter, and estimate distinct buyers per quarter and over all time."""
    archive = Archive(spark, data_dir)
    return estimates.estimate_distinct_buyers(
        estimates.summarise_buyers(
            create_run_from_archive(archive), archive.feed(GLOBAL)
        )
    )


def approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of revenue per product category."""
    return estimates.estimate_revenue_percentiles(
        conform(Archive(spark, data_dir).feeds())
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the buyers, products and branches that account for at least 1% of the international lines."""
    return estimates.find_heavy_hitters(
        Archive(spark, data_dir).feed(GLOBAL), REQUIRED_IDS
    )


def product_cost_estimate(
    spark: SparkSession, data_dir: str, from_day: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict the product cost of recent international orders with a model trained on earlier orders."""
    return costs.estimate_costs(
        get_latest_orders(Archive(spark, data_dir).feed(GLOBAL)), from_day
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the mart's buyers into four segments by recency, frequency and order value."""
    return segments.segment_buyers(Archive(spark, data_dir).table("mart_fact"))


def country_order_forecast(
    spark: SparkSession, data_dir: str, first_month: date = date(2023, 8, 1)
) -> DataFrame:
    """Forecast three months of orders per country from earlier facts, and return the forecast alongside actuals."""
    return forecast.forecast_orders(
        *Archive(spark, data_dir).tables("mart_fact", "core_geo"), first_month
    )
