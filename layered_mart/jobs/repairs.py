"""Correction and cleanup jobs for the archive's existing core tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from layered_mart.functions.dates import trunc_to_quarter
from layered_mart.functions.values import row_count
from layered_mart.jobs.context import create_run_from_archive, load_and_read_table
from layered_mart.operators.lookup import join_lookup
from layered_mart.plans.core_facts import LOSSLESS, NATURAL_KEYS, load_core_facts
from layered_mart.plans.late_members import resolve_unknown_members
from layered_mart.plans.products import compact_history
from layered_mart.plans.repairs import (
    apply_corrections,
    deduplicate_geo_dimension,
    name_unknown_branches,
    repair_time_keys,
)
from layered_mart.schemas import (
    AMOUNT_COLUMNS,
    CORE_DIMENSIONS,
    FACT_KEY,
    ORDER_QUARTER,
)
from layered_mart.sources.archive import Archive
from layered_mart.sources.feeds import (
    conform,
    dimension_input,
    get_latest_orders_by_feed,
    union_all,
)
from layered_mart.storage.scratch import ScratchSpace


def fact_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge order amendments and date corrections, and return the core facts with the action applied to each."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive, "core_fact", "core_time")
    facts = load_and_read_table(
        run,
        "core_fact",
        apply_corrections,
        conform(get_latest_orders_by_feed(archive.feeds())),
    )
    facts = facts.withColumn(ORDER_QUARTER, trunc_to_quarter())
    return facts.select(
        "transaction_id",
        "source_entity",
        *FACT_KEY,
        ORDER_QUARTER,
        "time_id",
        *AMOUNT_COLUMNS,
        "action",
    )


def late_member_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new orders with unknown members, add the late-arriving members, and return each updated key with its member."""
    archive = Archive(spark, data_dir)
    run = create_run_from_archive(archive, *CORE_DIMENSIONS, "core_fact")
    with ScratchSpace(spark) as scratch:
        orders = scratch.stage(
            dimension_input(get_latest_orders_by_feed(archive.feeds(), scratch)),
            compact=True,
        ).rows
        load_core_facts(run, orders, LOSSLESS)
        key_updates = resolve_unknown_members(run, orders, loaded_since=run.time)

    def read_members(dimension: str) -> DataFrame:
        dimension_df = run.warehouse.read(f"core_{dimension}").withColumnRenamed(
            "order_date", "order_dt"
        )
        surrogate_key = f"{dimension}_id"
        natural_key = concat_ws("|", *NATURAL_KEYS[dimension])
        return dimension_df.select(
            lit(surrogate_key).alias("column_name"),
            col(surrogate_key).alias("new_id"),
            natural_key.alias("member"),
        )

    enriched_updates = join_lookup(
        key_updates,
        union_all(map(read_members, NATURAL_KEYS)),
        ["column_name", "new_id"],
    )
    return enriched_updates.select(*key_updates.columns, "member")


def geo_duplicate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the geo dimension, and return the facts remapped to the surviving key."""
    return deduplicate_geo_dimension(
        create_run_from_archive(Archive(spark, data_dir), "core_geo", "core_fact")
    )


def fact_time_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace fallback or dangling time keys with the key for the order date, and return the repaired facts."""
    return repair_time_keys(
        create_run_from_archive(Archive(spark, data_dir), "core_time", "core_fact")
    )


def branch_rename_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename unknown branches in place, and return all branches with fact counts to show rows, keys and facts are preserved."""
    archive = Archive(spark, data_dir)
    branches = load_and_read_table(
        create_run_from_archive(archive, "core_branch"),
        "core_branch",
        name_unknown_branches,
    )
    fact_counts = (
        archive.table("core_fact")
        .groupBy("branch_id")
        .agg(row_count().alias("fact_rows"))
    )
    flagged_branches = branches.selectExpr(
        "* EXCEPT (insert_dt, action)", "action = 'updated' AS renamed"
    )
    return flagged_branches.join(fact_counts, "branch_id", "left").fillna(
        0, ["fact_rows"]
    )


def product_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a contiguous history for each product, merging identical consecutive versions."""
    run = create_run_from_archive(Archive(spark, data_dir), "core_product")
    compact_history(run)
    return run.warehouse.read("core_product_compacted").drop(
        "product_name", "last_updated"
    )
