"""Incremental loads of the source and clean layers into an empty warehouse, one delivery at a time."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, to_date, upper, when

from layered_mart.functions.dates import start_of_day
from layered_mart.jobs.context import create_warehouse
from layered_mart.plans.increments import (
    CleanRules,
    SourceRules,
    load_clean,
    load_source,
    load_sources,
    source_rules,
)
from layered_mart.plans.logs import FAILED, PENDING
from layered_mart.plans.warehouse import LoadError, Run, Warehouse
from layered_mart.schemas import ARRIVAL_SCHEMA, SHIPPING_COLUMNS
from layered_mart.session import run_concurrently
from layered_mart.sources.archive import Archive
from layered_mart.sources.feeds import FEEDS, GLOBAL, LOCAL, Feed, iter_daily_deliveries


def source_local_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries into the local source table and return it. The watermark comes from the load log."""
    return (
        _load_deliveries(spark, data_dir, load_source, LOCAL)
        .read(LOCAL.source_table)
        .drop(*ARRIVAL_SCHEMA)
    )


def source_global_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries into the international source table and return it. The watermark comes from the table itself."""
    return (
        _load_deliveries(spark, data_dir, load_source, GLOBAL)
        .read(GLOBAL.source_table)
        .drop(*ARRIVAL_SCHEMA)
    )


def source_load_with_lookback(
    spark: SparkSession, data_dir: str, lookback_days: int = 45
) -> DataFrame:
    """Load and return the international source table, with a lookback window for late rows and full-row updates."""
    load = partial(
        load_source, rules=SourceRules(lookback_days=lookback_days, overwrite=None)
    )
    return (
        _load_deliveries(spark, data_dir, load, GLOBAL)
        .read(GLOBAL.source_table)
        .drop(*SHIPPING_COLUMNS, "insert_dt")
    )


def source_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both source tables for every delivery date, and return each load's row counts and watermark."""
    warehouse = create_warehouse(spark)
    for day, deliveries in iter_daily_deliveries(Archive(spark, data_dir).feeds()):
        load_sources(warehouse.start_run(start_of_day(day)), deliveries)
    return _read_load_log(
        warehouse,
        "source",
        "inserted_rows",
        "updated_rows",
        "skipped_rows",
        "last_order_date",
        "status",
    )


def source_load_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source tables in strict mode, continuing past rejected deliveries, and return the load log."""

    def load(run: Run, feed: Feed, delivery: DataFrame) -> None:
        with suppress(LoadError):
            load_source(run, feed, delivery, source_rules(strict=True)[feed])

    warehouse = _load_deliveries(spark, data_dir, load, *FEEDS)
    return _read_load_log(
        warehouse,
        "source",
        "status",
        "loaded_rows",
        "last_order_date",
        "table_rows",
        "error_message",
    )


def clean_local_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery through the source and clean layers, and return the local clean table."""
    return _load_deliveries(spark, data_dir, _load_source_and_clean, LOCAL).read(
        LOCAL.clean_table
    )


def clean_global_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery through the source and clean layers, and return the international clean table."""
    return _load_deliveries(spark, data_dir, _load_source_and_clean, GLOBAL).read(
        GLOBAL.clean_table
    )


def clean_load_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean tables in strict mode, where a missing ID fails only that load, and return the load log."""
    warehouse = _load_deliveries(
        spark,
        data_dir,
        partial(_load_source_and_clean, rules=CleanRules(strict=True)),
        *FEEDS,
    )
    return _read_load_log(
        warehouse,
        "clean",
        "status",
        "loaded_rows",
        "bad_rows",
        "last_order_date",
        "table_rows",
    )


def load_log_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source and clean layers in strict mode, continuing past failures, and return the status of all four tables."""

    def load(run: Run, feed: Feed, delivery: DataFrame) -> None:
        with suppress(LoadError):
            load_source(run, feed, delivery, source_rules(strict=True)[feed])
            load_clean(run, feed, CleanRules(strict=True))

    load_log = _load_deliveries(spark, data_dir, load, *FEEDS).load_log
    load_log.seed(
        name for feed in FEEDS for name in (feed.source_table, feed.clean_table)
    )
    return load_log.overview()


def _load_source_and_clean(
    run: Run, feed: Feed, delivery: DataFrame, rules: CleanRules = CleanRules()
) -> None:
    load_source(run, feed, delivery)
    load_clean(run, feed, rules)


def _load_deliveries(
    spark: SparkSession,
    data_dir: str,
    load: Callable[[Run, Feed, DataFrame], object],
    *feeds: Feed,
) -> Warehouse:
    """Call ``load`` for each delivery in order, as of its delivery date. Feeds share no tables and run concurrently."""
    archive = Archive(spark, data_dir)
    warehouse = create_warehouse(spark)

    def load_feed(feed: Feed) -> None:
        for day, deliveries in iter_daily_deliveries({feed: archive.feed(feed)}):
            load(warehouse.start_run(start_of_day(day)), feed, deliveries[feed])

    run_concurrently(spark, *(partial(load_feed, feed) for feed in feeds))
    return warehouse


def _read_load_log(warehouse: Warehouse, layer: str, *columns: str) -> DataFrame:
    """Return the load log entries for one layer, by feed and delivery date."""
    history = warehouse.load_log.history()
    loads = history.filter(
        col("table_name").startswith(f"{layer}_") & (col("status") != PENDING)
    ).withColumns(
        {
            "source_entity": upper(substring_index("table_name", "_", -1)),
            "delivered_on": to_date("run_time"),
            "loaded_rows": col("inserted_rows") + col("updated_rows"),
            "bad_rows": when(col("status") == FAILED, col("rejected_rows")).otherwise(
                0
            ),
        }
    )
    return loads.select("source_entity", "delivered_on", *columns)
