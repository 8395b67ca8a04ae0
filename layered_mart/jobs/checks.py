"""Read-only data quality checks on the archive's feeds, facts, product history and run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layered_mart.quality import constraints, facts, feeds, history, runs, suppliers
from layered_mart.schemas import CORE_DIMENSIONS, FACT_KEY
from layered_mart.sources.archive import Archive
from layered_mart.sources.feeds import GLOBAL, LOCAL, conform, get_latest_orders_by_feed


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per delivery and column, and flag the required columns."""
    return feeds.count_missing_values(Archive(spark, data_dir).feeds())


def check_value_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows with an out-of-range rating or text that exceeds the core's length limits."""
    return feeds.find_limit_violations(Archive(spark, data_dir).feeds())


def batch_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting values within a single delivery."""
    return feeds.find_key_conflicts(Archive(spark, data_dir).feeds())


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving and amended orders excluded by the watermarks, and the layer that filters out each."""
    return feeds.find_late_orders(Archive(spark, data_dir).feeds())


def cross_source_order_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids present in both feeds, and flag those that would collide on the fact key."""
    archive = Archive(spark, data_dir)
    return feeds.find_shared_order_ids(archive.feed(LOCAL), archive.feed(GLOBAL))


def supplier_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct suppliers, incoming or existing, that share a 'name-country' label."""
    archive = Archive(spark, data_dir)
    return suppliers.find_label_collisions(
        conform(archive.feeds()), archive.table("core_supplier")
    )


def supplier_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each supplier's spelling variants in the feeds to its most frequent spelling."""
    return suppliers.find_spelling_variants(conform(Archive(spark, data_dir).feeds()))


def check_duplicate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with duplicate mart facts for the same date."""
    return constraints.find_duplicate_keys(
        Archive(spark, data_dir).table("mart_fact"), FACT_KEY
    )


def check_redated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders stored under multiple dates in the core, with the resulting double-counted revenue."""
    return facts.find_redated_orders(Archive(spark, data_dir).table("core_fact"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys in both fact tables and the product history."""
    archive = Archive(spark, data_dir)
    tables = {
        name: archive.table(name) for name in ("core_fact", "mart_fact", "core_product")
    }
    return constraints.find_orphan_keys(tables, archive.dimensions())


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each unique, not-null, length and range constraint on the existing tables."""
    archive = Archive(spark, data_dir)
    table_names = (*CORE_DIMENSIONS, "core_fact", "mart_fact")
    return constraints.build_constraint_report(
        {name: archive.table(name) for name in table_names}
    )


def check_facts_missing_in_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find core facts missing from the mart, and flag those that the next mart load will pick up."""
    return facts.find_missing_in_mart(
        *Archive(spark, data_dir).tables("core_fact", "mart_fact")
    )


def check_mart_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mart facts that differ from their core fact or no longer exist in the core."""
    return facts.find_mart_drift(
        *Archive(spark, data_dir).tables("core_fact", "mart_fact")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue across the feeds, core and mart, by source and quarter."""
    archive = Archive(spark, data_dir)
    return facts.reconcile_layers(
        conform(get_latest_orders_by_feed(archive.feeds())),
        *archive.tables("core_fact", "mart_fact"),
    )


def check_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SCD2 overlaps, gaps, invalid dates and incorrect flags, and products without exactly one open version."""
    return history.find_history_violations(
        Archive(spark, data_dir).table("core_product")
    )


def product_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's versions, ranked newest first, with the changes in each version."""
    return history.get_version_changes(Archive(spark, data_dir).table("core_product"))


def fact_product_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the product version valid as of each core fact's order date."""
    return history.get_versions_as_of_order_date(
        *Archive(spark, data_dir).tables("core_fact", "core_product")
    )


def run_log_latest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest log entries for each load step."""
    return runs.get_latest_entries(Archive(spark, data_dir).table("run_log"))


def run_log_incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed or unfinished runs and the step at which each stopped."""
    return runs.find_incomplete_runs(Archive(spark, data_dir).table("run_log"))


def run_log_step_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often each load step succeeded, failed or hung, and when it last succeeded."""
    return runs.summarise_step_health(Archive(spark, data_dir).table("run_log"))
