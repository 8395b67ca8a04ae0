"""Jobs that parse raw CSV lines into typed rows and conform the feeds to a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from layered_mart.functions.values import row_count, sum_amounts
from layered_mart.jobs.context import create_run_from_archive
from layered_mart.plans.landing import land_lines, land_valid_files
from layered_mart.quality.feeds import deduplicate_lines, get_latest_lines
from layered_mart.schemas import ARRIVAL_SCHEMA, SHIPPING_COLUMNS
from layered_mart.sources.archive import Archive
from layered_mart.sources.csv_files import (
    validate_files,
    read_sales_except,
    select_feed_rows,
)
from layered_mart.sources.feeds import (
    FEEDS,
    GLOBAL,
    LOCAL,
    Feed,
    to_source_schema,
    conform,
    fill_missing_text,
    union_all,
)
from layered_mart.storage.scratch import materialize
from layered_mart.streaming.replay import (
    get_archived_file_hashes,
    restore_csv_files,
    extract_file_hash,
)


def local_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the local CSV files as typed rows, and quarantine malformed lines."""
    return _ingest(Archive(spark, data_dir), LOCAL)


def global_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the international CSV files as typed rows, mapping region to city, and quarantine malformed lines."""
    return _ingest(Archive(spark, data_dir), GLOBAL)


def _ingest(archive: Archive, feed: Feed) -> DataFrame:
    lines = archive.table("csv_lines").filter(col("source_entity") == feed.entity)
    return to_source_schema(
        feed,
        select_feed_rows(feed, land_lines(create_run_from_archive(archive), lines)),
    ).drop(*SHIPPING_COLUMNS)


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each CSV file as a whole, ingest the valid files, and return the validation results."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive)
    land_valid_files(run, archive.table("csv_lines"))
    return run.recorded("csv_files").drop("first_error", "run_time")


def csv_query_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by feed and category directly from the archived CSV files, excluding invalid files.

    The first error in each excluded file is recorded in ``csv_files``.
    """
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive)
    lines = archive.table("csv_lines")
    folders = restore_csv_files(lines)
    validation_results = (
        validate_files(spark, feed, folders[feed]).withColumn("feed", lit(feed.name))
        for feed in FEEDS
    )
    # A large file is restored in several parts. If any part is invalid, reject them all.
    file_parts = materialize(
        union_all(validation_results).withColumn(
            "token", extract_file_hash("file_name")
        )
    ).rows
    invalid_parts = file_parts.filter("malformed_lines > 0")
    rejected_files = materialize(
        file_parts.join(invalid_parts, ["feed", "token"], "left_semi").select(
            "file_name"
        )
    ).rows
    with run.step("judge_csv_files") as step:
        step.rows = run.record(
            "csv_files",
            get_archived_file_hashes(lines).join(
                invalid_parts.drop("file_name"), "token"
            ),
        )

    def aggregate_sales(feed: Feed) -> DataFrame:
        sales = fill_missing_text(
            read_sales_except(spark, feed, folders[feed], rejected_files)
        )
        return sales.groupBy(
            lit(feed.entity).alias("source_entity"), "product_category"
        ).agg(
            row_count().alias("data_lines"),
            count_distinct("order_src_id").alias("orders"),
            *sum_amounts("revenue"),
            F.min("order_dt").alias("first_order_date"),
            F.max("order_dt").alias("last_order_date"),
        )

    return union_all(map(aggregate_sales, FEEDS))


def conform_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines from both feeds in a common schema, with lineage and shipping columns."""
    return conform(Archive(spark, data_dir).feeds()).drop(*ARRIVAL_SCHEMA)


def feed_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the international feed and count the occurrences of each row."""
    return deduplicate_lines(GLOBAL, Archive(spark, data_dir).feed(GLOBAL))


def latest_row_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest line for each international order."""
    return get_latest_lines(Archive(spark, data_dir).feed(GLOBAL))
