"""Jobs that load all feed rows into the normalised core, starting from the archive's existing tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from layered_mart.functions.dates import collect_quarters
from layered_mart.functions.values import all_not_null
from layered_mart.jobs.context import (
    create_run_from_archive,
    load_and_read_table,
    with_is_new,
)
from layered_mart.operators.keys import assign_sequential_keys
from layered_mart.operators.lookup import anti_join
from layered_mart.plans import core_dimensions, products
from layered_mart.plans.core_facts import (
    FIRST_MEMBER_FALLBACK,
    LOSSLESS,
    FactRules,
    load_core_facts,
)
from layered_mart.plans.quarters import record_quarters, count_rows_per_quarter
from layered_mart.plans.recent import refresh_recent_facts, refresh_recent_facts_from
from layered_mart.plans.warehouse import Run
from layered_mart.schemas import (
    AMOUNT_COLUMNS,
    CORE_DIMENSIONS,
    DIMENSION_KEYS,
    FACT_KEY,
    PRODUCT_STATE_COLUMNS,
    SUPPLIER_NATURAL_KEY,
)
from layered_mart.sources.archive import Archive
from layered_mart.sources.feeds import (
    ORDER_KEY_COLUMNS,
    Feed,
    conform,
    dimension_input,
    get_latest_orders_by_feed,
)
from layered_mart.storage.scratch import materialize

_VALIDITY_COLUMNS = ("start_dt", "end_dt", "is_active")


def core_geo_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new locations from both feeds and return the geography dimension."""
    return with_is_new(
        _load_dimension(spark, data_dir, "core_geo", core_dimensions.load_places)
    )


def core_supplier_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new suppliers with their highest rating and return the supplier dimension."""
    return with_is_new(
        _load_dimension(
            spark, data_dir, "core_supplier", core_dimensions.load_suppliers
        )
    )


def core_buyer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new buyers from both feeds and return the buyer dimension."""
    return with_is_new(
        _load_dimension(spark, data_dir, "core_buyer", core_dimensions.load_buyers)
    )


def core_time_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new order dates from both feeds and return the time dimension."""
    return with_is_new(
        _load_dimension(spark, data_dir, "core_time", core_dimensions.load_days)
    )


def core_branch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the branches that have sales and return the branch dimension."""
    return _load_dimension(
        spark, data_dir, "core_branch", core_dimensions.load_branches
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, name: str, load: Callable[[Run, DataFrame], int]
) -> DataFrame:
    archive = Archive(spark, data_dir)
    return load_and_read_table(
        create_run_from_archive(archive, name),
        name,
        load,
        dimension_input(archive.feeds()),
    )


def inferred_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert inferred members for missing suppliers that products reference; return them with product counts."""
    archive = Archive(spark, data_dir)
    sales = dimension_input(archive.feeds()).filter("product_src_id IS NOT NULL")
    product_counts = sales.groupBy(*SUPPLIER_NATURAL_KEY).agg(
        count_distinct("product_src_id").alias("waiting_products")
    )
    product_counts = materialize(
        anti_join(product_counts, archive.table("core_supplier"), SUPPLIER_NATURAL_KEY)
    ).rows
    suppliers = load_and_read_table(
        create_run_from_archive(archive, "core_supplier"),
        "core_supplier",
        core_dimensions.infer_suppliers,
        product_counts,
    )
    inferred_df = suppliers.filter("action = 'inserted'").join(
        product_counts, list(SUPPLIER_NATURAL_KEY)
    )
    return inferred_df.select(
        "supplier_id",
        "supplier_src_id",
        *SUPPLIER_NATURAL_KEY,
        "supplier_rating",
        "waiting_products",
    )


def supplier_rating_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each existing supplier's rating with its latest valid one (SCD1); return the old and new ratings."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive, "core_supplier")
    lines = conform(archive.feeds())
    old_ratings = archive.table("core_supplier").selectExpr(
        "supplier_id", "supplier_rating AS old_rating"
    )
    suppliers = load_and_read_table(
        run, "core_supplier", core_dimensions.refresh_supplier_ratings, lines
    )
    return suppliers.join(old_ratings, "supplier_id").selectExpr(
        "supplier_id",
        *SUPPLIER_NATURAL_KEY,
        "old_rating",
        "supplier_rating",
        "last_updated",
        "action = 'updated' AS changed",
    )


def core_product_scd2_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close outdated SCD2 versions, open one for each incoming variant, and return the product history."""
    history = _load_products(Archive(spark, data_dir), products.load_product_variants)
    return history.select(
        "product_id",
        "product_src_id",
        "product_name",
        *PRODUCT_STATE_COLUMNS,
        *_VALIDITY_COLUMNS,
        "action",
    )


def product_scd2_latest_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the SCD2 history with one open version per incoming product, based on its latest sale."""
    history = _load_products(Archive(spark, data_dir), products.load_latest_products)
    return history.select(
        "product_id",
        "product_src_id",
        *PRODUCT_STATE_COLUMNS,
        *_VALIDITY_COLUMNS,
        "action",
    )


def _load_products(
    archive: Archive, load: Callable[[Run, DataFrame], int]
) -> DataFrame:
    run = create_run_from_archive(archive, "core_product", "core_supplier")
    history = load_and_read_table(
        run, "core_product", load, dimension_input(archive.feeds())
    )
    return products.with_supplier_names(history, run.table("core_supplier").read())


def product_history_by_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product history in business time, from the order dates on which category or supplier changed."""
    history = products.build_history_by_order_date(
        dimension_input(Archive(spark, data_dir).feeds())
    )
    return history.select(
        "product_src_id", "version_no", *PRODUCT_STATE_COLUMNS, *_VALIDITY_COLUMNS
    )


def core_quarter_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the quarter partitions spanned by the incoming dates, and return them with row counts per feed."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive)
    feeds = {f"{feed.name}_rows": lines for feed, lines in archive.feeds().items()}
    counts = materialize(
        count_rows_per_quarter(feeds), quarters=collect_quarters("from_dt")
    )
    record_quarters(run, "core", counts.figures["quarters"])
    quarters = run.table("core_quarters").read()
    return (
        quarters.join(counts.rows, "from_dt", "left")
        .fillna(0)
        .select(*quarters.columns, *feeds)
    )


def core_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and return the new core facts, looking up geography by the two raw location columns."""

    def conform_with_raw_location(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
        return conform(feeds).withColumnRenamed("location", "country")

    return _load_new_facts(
        Archive(spark, data_dir), conform_with_raw_location, FIRST_MEMBER_FALLBACK
    )


def core_fact_load_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds without dropping orders and return the new facts. Failed lookups map to an unknown member."""
    new_facts = _load_new_facts(Archive(spark, data_dir), dimension_input, LOSSLESS)
    return new_facts.select(
        "source_entity", *FACT_KEY, *DIMENSION_KEYS, *AMOUNT_COLUMNS
    )


def _load_new_facts(
    archive: Archive,
    transform: Callable[[Mapping[Feed, DataFrame]], DataFrame],
    rules: FactRules,
) -> DataFrame:
    run = create_run_from_archive(archive, *CORE_DIMENSIONS, "core_fact")
    feeds = archive.feeds()
    load = partial(load_core_facts, lines=transform(feeds))
    facts = load_and_read_table(
        run, "core_fact", load, transform(get_latest_orders_by_feed(feeds)), rules
    )
    refresh_recent_facts(run, "core", rules.key)
    return facts.filter("action = 'inserted'").drop("action")


def core_recent_facts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the core facts that were loaded within 24 hours of the latest load."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive)
    refresh_recent_facts_from(run, "core", archive.table("core_fact"))
    return run.warehouse.read("core_recent_fact")


def dense_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to incoming orders missing from the core, by date, order id and feed."""
    archive = Archive(spark, data_dir)
    sort_cols = ("order_dt", "order_id", "source_entity")
    facts = archive.table("core_fact")
    lines = conform(archive.feeds()).filter(all_not_null(ORDER_KEY_COLUMNS))
    order_keys = lines.selectExpr(
        "order_src_id AS order_id", "order_dt", "source_entity"
    ).distinct()
    max_id = facts.agg(F.max("transaction_id")).first()[0] or 0
    return assign_sequential_keys(
        anti_join(order_keys, facts, order_keys.columns),
        sort_cols,
        "transaction_id",
        max_id + 1,
    )
