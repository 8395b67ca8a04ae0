"""End-to-end warehouse loads: single-run, incremental, reload after edits, CSV ingestion, restart and replay."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, when

from layered_mart.functions.dates import start_of_day
from layered_mart.functions.values import row_count
from layered_mart.jobs.context import (
    RUN_TIME,
    create_warehouse,
    create_run_from_archive,
)
from layered_mart.operators.lookup import Lookup, join_lookups
from layered_mart.plans.full_load import (
    LoadRules,
    build_correction_rules,
    load_csv_lines,
    load_warehouse,
    replay_deliveries,
)
from layered_mart.plans.increments import TOO_EARLY, TOO_LONG
from layered_mart.plans.products import read_history_with_suppliers
from layered_mart.plans.recovery import run_recovery_drill
from layered_mart.plans.repairs import update_rows
from layered_mart.plans.warehouse import Warehouse
from layered_mart.quality.warehouse import summarise_quarantine
from layered_mart.schemas import (
    AMOUNT_COLUMNS,
    CORE_DIMENSIONS,
    FACT_KEY,
    MART_DIMENSIONS,
    PRODUCT_STATE_COLUMNS,
    SUPPLIER_NATURAL_KEY,
)
from layered_mart.session import run_concurrently
from layered_mart.sources.archive import Archive
from layered_mart.sources.feeds import FEEDS, Feed, find_overlong_columns, union_all
from layered_mart.storage.scratch import new_shared_path


def full_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all layers from both feeds in one batch; return the mart facts joined to their six dimensions."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive)
    load_warehouse(run, archive.feeds())
    return _join_mart_dimensions(
        run.warehouse,
        core_product=["product_src_id"],
        core_buyer=["buyer_src_id"],
        core_branch=["branch_src_id"],
        mart_supplier=[*SUPPLIER_NATURAL_KEY, "supplier_rating"],
        mart_geo=["country", "city"],
        mart_time=["cal_year", "cal_quarter"],
    ).drop("insert_dt")


def full_warehouse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all layers from both feeds in one batch; return quarantined row counts by table and reason."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive)
    load_warehouse(run, archive.feeds())
    return summarise_quarantine(run.warehouse)


def full_warehouse_load_with_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all layers with the core's length limits; return each loaded or quarantined order with its outcome."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive)
    load_warehouse(run, archive.feeds(), LoadRules().within_limits())
    reason = col("reason")
    read_table = run.warehouse.read
    clean_outcome = when(reason == TOO_EARLY, "too_early").when(
        reason.startswith(TOO_LONG), "too_long"
    )
    core_outcome = when(reason.startswith("missing"), "missing_amount").otherwise(
        "key_taken"
    )

    def with_outcome(
        orders: DataFrame, outcome: Column, overlong_cols: Column | None = None
    ) -> DataFrame:
        outcome_cols = (
            outcome.alias("outcome"),
            lit(overlong_cols).cast("string").alias("long_columns"),
        )
        renamed_df = orders.withColumnRenamed("order_src_id", "order_id")
        return renamed_df.select("source_entity", *FACT_KEY, "revenue", *outcome_cols)

    def read_clean_rejects(feed: Feed) -> DataFrame:
        orders = read_table(f"rejected_{feed.clean_table}").withColumn(
            "source_entity", lit(feed.entity)
        )
        return with_outcome(
            orders, clean_outcome.otherwise("missing_id"), find_overlong_columns(feed)
        )

    loaded_df = with_outcome(read_table("mart_fact"), lit("loaded"))
    return union_all(
        [
            loaded_df,
            with_outcome(read_table("rejected_core_fact"), core_outcome),
            *map(read_clean_rejects, FEEDS),
        ]
    )


def core_reload_after_clean_edit(
    spark: SparkSession,
    data_dir: str,
    category: str = "Coats",
    new_name: str = "Outerwear",
    reload_day: date = date(2025, 2, 1),
) -> DataFrame:
    """Load, rename a category in the clean tables and reload; return the product versions with mart fact counts."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive)
    load_warehouse(run, archive.feeds())
    reload_run = run.warehouse.start_run(start_of_day(reload_day))
    update_args = col("product_category") == category, {
        "product_category": lit(new_name)
    }
    run_concurrently(
        spark,
        *(
            partial(update_rows, reload_run, feed.clean_table, *update_args)
            for feed in FEEDS
        ),
    )
    load_warehouse(reload_run, {})
    fact_counts = (
        run.warehouse.read("mart_fact")
        .groupBy("product_id")
        .agg(row_count().alias("fact_rows"))
    )
    versions = (
        read_history_with_suppliers(reload_run)
        .join(fact_counts, "product_id", "left")
        .fillna(0, ["fact_rows"])
    )
    return versions.select(
        "product_src_id",
        "start_dt",
        "end_dt",
        "is_active",
        *PRODUCT_STATE_COLUMNS,
        "fact_rows",
    )


def full_warehouse_incremental_load(
    spark: SparkSession, data_dir: str, split: date = date(2024, 7, 1)
) -> DataFrame:
    """Load the deliveries before ``split``, then the rest; return the mart facts with the run that inserted each."""
    return _load_in_two_runs(Archive(spark, data_dir), split, LoadRules())


def full_warehouse_load_with_corrections(
    spark: SparkSession, data_dir: str, split: date = date(2024, 7, 1)
) -> DataFrame:
    """Load in two runs, accepting all late and amended orders; return each mart fact and the run that last wrote it."""
    return _load_in_two_runs(Archive(spark, data_dir), split, build_correction_rules())


def _load_in_two_runs(archive: Archive, split: date, rules: LoadRules) -> DataFrame:
    warehouse = create_warehouse(archive.spark)
    first_run = warehouse.start_run(start_of_day(split))
    second_run = warehouse.start_run(RUN_TIME)
    is_before_split = col("delivered_on") < lit(split)
    for run, batch_filter in (
        (first_run, is_before_split),
        (second_run, ~is_before_split),
    ):
        load_warehouse(
            run,
            {
                feed: lines.filter(batch_filter)
                for feed, lines in archive.feeds().items()
            },
            rules,
        )
    facts = _join_mart_dimensions(
        warehouse, core_product=["product_src_id"], core_buyer=["buyer_src_id"]
    )
    run_no = when(col("insert_dt") == first_run.stamp, 1).otherwise(2).alias("run_no")
    return facts.select(
        *FACT_KEY,
        run_no,
        "source_entity",
        *AMOUNT_COLUMNS,
        "product_src_id",
        "buyer_src_id",
    )


def full_warehouse_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each archived delivery through all layers; return the mart facts with their run and product version."""
    warehouse = create_warehouse(spark)
    replay_deliveries(warehouse, Archive(spark, data_dir).feeds())
    facts = _join_mart_dimensions(
        warehouse,
        core_product=["product_src_id", "product_category", "start_dt", "end_dt"],
    )
    column_mapping = {
        "insert_dt": "run_time",
        "start_dt": "version_start_dt",
        "end_dt": "version_end_dt",
    }
    return facts.withColumnsRenamed(column_mapping)


def full_warehouse_load_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV files into a warehouse seeded from the archive; return the logged core insert counts."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(
        archive, *CORE_DIMENSIONS, *MART_DIMENSIONS, "core_fact", "mart_fact"
    )
    load_csv_lines(run, archive.table("csv_lines"))
    table_names = [
        name for name in (*CORE_DIMENSIONS, "core_fact") if name != "core_product"
    ]
    steps = run.warehouse.run_log.read().filter(
        col("procedure_name").isin([f"load_{name}" for name in table_names])
    )
    return steps.select(
        regexp_replace("procedure_name", "^load_", "").alias("table_name"),
        "rows_inserted",
    )


def full_warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds with two interruptions and restarts; return the resulting row counts for each layer."""
    warehouse = run_recovery_drill(
        spark,
        new_shared_path(spark, "warehouse"),
        Archive(spark, data_dir).feeds(),
        RUN_TIME,
    )
    feed_tables = [
        name for feed in FEEDS for name in (feed.source_table, feed.clean_table)
    ]
    tables = {
        name: warehouse.table(name).read()
        for name in (*feed_tables, *CORE_DIMENSIONS, "core_fact", "mart_fact")
    }
    tables["core_product"] = tables["core_product"].select("product_src_id").distinct()
    return union_all(
        df.agg(lit(name).alias("table_name"), row_count().alias("row_count"))
        for name, df in tables.items()
    )


def _join_mart_dimensions(warehouse: Warehouse, **attributes: list[str]) -> DataFrame:
    """Join the given dimension attributes onto the mart facts. Source ids and versions exist only in the core."""
    fact_cols = (*FACT_KEY, "insert_dt", "source_entity", *AMOUNT_COLUMNS)
    join_keys = {name: warehouse.table(name).columns[0] for name in attributes}
    lookups = [
        Lookup(warehouse.table(name).read().select(key, *attributes[name]), [key])
        for name, key in join_keys.items()
    ]
    facts = warehouse.table("mart_fact").read().select(*fact_cols, *join_keys.values())
    return join_lookups(facts, lookups).select(
        *fact_cols, *(column for columns in attributes.values() for column in columns)
    )
