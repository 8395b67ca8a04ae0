"""Jobs that load the star schema mart from the archived core layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from layered_mart.functions.dates import trunc_to_quarter, get_quarter_partitions
from layered_mart.jobs.context import create_run_from_archive, load_and_read_table
from layered_mart.plans.mart_facts import (
    audit_next_merge,
    backfill_quarters,
    merge_core_facts,
    repair_mart_facts,
)
from layered_mart.plans.quarters import record_quarters, count_rows_per_quarter
from layered_mart.plans.recent import refresh_recent_facts_from
from layered_mart.schemas import (
    DIMENSION_KEYS,
    FACT_KEY,
    MEASURE_COLUMNS,
    ORDER_QUARTER,
)
from layered_mart.sources.archive import Archive


def mart_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newer core rows into the mart, and return the mart facts with the action applied to each."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive, "mart_fact", "mart_time", "mart_product")
    return load_and_read_table(
        run, "mart_fact", merge_core_facts, archive.table("core_fact")
    )


def mart_fact_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair missing, drifted, duplicate and orphaned rows from the core layer, and return the mart facts."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive, "mart_fact", "mart_time", "mart_product")
    return load_and_read_table(
        run, "mart_fact", repair_mart_facts, archive.table("core_fact")
    )


def mart_quarter_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the mart facts by quarter, record the quarters the core spans, and count core and mart rows in each."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive, "mart_fact")
    core_facts = archive.table("core_fact")
    record_quarters(run, "mart", get_quarter_partitions(core_facts))
    fact_tables = {"core_rows": core_facts, "mart_rows": run.table("mart_fact").read()}
    quarters = run.table("mart_quarters").read()
    return (
        quarters.join(count_rows_per_quarter(fact_tables), "from_dt", "left")
        .fillna(0)
        .select(*quarters.columns, *fact_tables)
    )


def mart_recent_facts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the mart facts loaded within 24 hours of the latest load, deduplicated by order and date."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive)
    refresh_recent_facts_from(run, "mart", archive.table("mart_fact"))
    return run.warehouse.read("mart_recent_fact")


def mart_quarter_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 4, 1),
    last: date = date(2023, 12, 31),
) -> DataFrame:
    """Backfill a range of quarters from the core layer, and return the mart facts."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive, "mart_fact")
    facts = load_and_read_table(
        run, "mart_fact", backfill_quarters, archive.table("core_fact"), first, last
    )
    facts = facts.withColumns(
        {ORDER_QUARTER: trunc_to_quarter(), "rebuilt": facts.action == "inserted"}
    )
    return facts.select(
        *FACT_KEY,
        ORDER_QUARTER,
        *DIMENSION_KEYS,
        *MEASURE_COLUMNS,
        "source_entity",
        "insert_dt",
        "rebuilt",
    )


def load_audit_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return what the next mart merge would insert, update or leave unchanged, by source and quarter."""
    archive = Archive(spark, data_dir)
    audit = audit_next_merge(
        create_run_from_archive(archive), *archive.tables("core_fact", "mart_fact")
    )
    return audit.drop("run_time").withColumnRenamed("load_action", "action")
