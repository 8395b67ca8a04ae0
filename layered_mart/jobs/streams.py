"""Streaming jobs that process all available archive data and stop. Each returns the table it maintains."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from layered_mart.jobs.context import create_warehouse, create_run_from_archive
from layered_mart.schemas import CORE_DIMENSIONS, REQUIRED_IDS
from layered_mart.sources.archive import Archive
from layered_mart.sources.feeds import FEEDS, GLOBAL, Feed, conform, dimension_input
from layered_mart.streaming import csv_ingest, dimensions, orders, replay, weeks
from layered_mart.streaming.streams import (
    process_available,
    read_csv_stream,
    read_feed_stream,
)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV files from a watched folder, and return the totals for each file."""
    lines = Archive(spark, data_dir).table("csv_lines")
    warehouse = create_warehouse(spark)
    process_available(
        warehouse,
        read_csv_stream(spark, replay.restore_csv_files(lines)),
        csv_ingest.land_csv_files,
    )
    totals = csv_ingest.get_landed_totals(
        warehouse, replay.extract_file_hash("file_name").alias("token")
    )
    return replay.get_archived_file_hashes(lines).join(totals, "token").drop("token")


def stream_source_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the international feed stream, including late-arriving lines, and return the source table."""
    warehouse = create_warehouse(spark)
    process_available(
        warehouse,
        _read_archived_streams(Archive(spark, data_dir), GLOBAL)[GLOBAL],
        orders.upsert_source,
    )
    return (
        warehouse.table("streamed_source_global", orders.STREAMED_SOURCE)
        .read()
        .select(*orders.SOURCE_COLUMNS)
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for both feeds, using only the latest line for each order."""
    warehouse = create_warehouse(spark)
    lines = conform(_read_archived_streams(Archive(spark, data_dir), *FEEDS))
    process_available(
        warehouse,
        lines.select(*orders.COUNTED_ORDERS.columns),
        orders.update_daily_totals,
    )
    return warehouse.table("daily_totals", orders.DAILY_TOTALS).read()


def stream_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products, buyers and branches in the feeds that are missing from the existing dimensions."""
    archive = Archive(spark, data_dir)
    warehouse = create_run_from_archive(
        archive, "core_product", "core_buyer", "core_branch"
    ).warehouse
    lines = conform(_read_archived_streams(archive, *FEEDS))
    process_available(
        warehouse,
        lines.select("delivered_on", *REQUIRED_IDS),
        dimensions.spot_new_members,
    )
    return warehouse.table("new_members", dimensions.NEW_MEMBERS).read()


def stream_fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per international line, with surrogate keys from the six existing dimensions."""
    archive = Archive(spark, data_dir)
    warehouse = create_run_from_archive(archive, *CORE_DIMENSIONS).warehouse
    process_available(
        warehouse,
        _read_archived_streams(archive, GLOBAL)[GLOBAL],
        dimensions.attach_dimension_keys,
    )
    return (
        warehouse.table("keyed_lines", dimensions.KEYED_LINES)
        .read()
        .select(*dimensions.KEYED_LINES.columns)
    )


def stream_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product history by delivery date. The stream stops after each delivery and resumes for the next."""
    warehouse = create_warehouse(spark)
    for input_paths in replay.replay_daily_deliveries(
        spark, Archive(spark, data_dir).feeds()
    ):
        sales = dimension_input(_read_feed_streams(spark, input_paths)).select(
            *dimensions.DELIVERED_PRODUCTS.columns
        )
        process_available(warehouse, sales, dimensions.merge_product_history)
    return warehouse.table("product_history", dimensions.PRODUCT_HISTORY).read()


def stream_weekly_lines_with_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate international lines by week, dropping arrivals past the cutoff. The stream resumes for each delivery."""
    warehouse = create_warehouse(spark)
    for input_paths in replay.replay_daily_deliveries(
        spark, {GLOBAL: Archive(spark, data_dir).feed(GLOBAL)}
    ):
        process_available(
            warehouse, _read_feed_streams(spark, input_paths)[GLOBAL], weeks.count_weeks
        )
    return weeks.get_weekly_totals(warehouse)


def _read_feed_streams(
    spark: SparkSession, paths: Mapping[Feed, str]
) -> dict[Feed, DataFrame]:
    return {feed: read_feed_stream(spark, feed, path) for feed, path in paths.items()}


def _read_archived_streams(archive: Archive, *feeds: Feed) -> dict[Feed, DataFrame]:
    # The braces turn the path into a glob, because a streaming source does not accept a single file path.
    return _read_feed_streams(
        archive.spark, {feed: archive.path(f"{{{feed.name}_feed}}") for feed in feeds}
    )
