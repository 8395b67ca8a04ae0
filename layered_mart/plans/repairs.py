"""In-place repairs of existing core rows. Each is safe to rerun after an interruption."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from layered_mart.functions.dates import get_quarter_partitions
from layered_mart.functions.values import all_not_null, any_column_differs
from layered_mart.operators.lookup import build_surrogate_key_lookup, join_lookup
from layered_mart.operators.merge import update_where
from layered_mart.operators.sieve import KeyBloomFilter
from layered_mart.operators.skew import fits_broadcast
from layered_mart.plans.core_dimensions import GEO_COLUMNS, load_days
from layered_mart.plans.upsert import UpsertBatch, OutdatedRows
from layered_mart.plans.warehouse import Run
from layered_mart.schemas import AMOUNT_COLUMNS, FIRST_KEY, UNKNOWN
from layered_mart.storage.scratch import materialize

_ORDER_KEY = ("source_entity", "order_id")
_CORRECTED_COLUMNS = ("order_dt", *AMOUNT_COLUMNS)


def update_rows(
    run: Run, table_name: str, condition: Column, values: Mapping[str, Column]
) -> int:
    """Apply ``values`` to the rows matching ``condition`` and return the number of updated rows.

    For tables partitioned by quarter, only partitions with a matching row are rewritten.
    """
    table = run.table(table_name)

    def apply_update(df: DataFrame) -> DataFrame:
        return update_where(
            df.withColumn("action", lit("kept")),
            condition,
            {**values, "action": lit("updated")},
        )

    with run.step(f"update_{table_name}") as step:
        if table.layout.by_quarter:
            partitions = get_quarter_partitions(table.read().filter(condition))
            step.rows = table.replace_partitions(
                apply_update(table.read(partitions)), partitions, clustered=True
            )["updated"]
        else:
            step.rows = table.replace(apply_update(table.read()))["updated"]
    return step.rows


def name_unknown_branches(run: Run) -> int:
    """Derive names for 'UNKNOWN' branches from their source ids (SCD Type 1). Keys and facts are unchanged."""
    is_unnamed = (col("branch_name") == UNKNOWN) & col("branch_src_id").isNotNull()
    branch_name = concat(lit("Branch "), col("branch_src_id").cast("string"))
    return update_rows(
        run,
        "core_branch",
        is_unnamed,
        {"branch_name": branch_name, "last_updated": run.stamp},
    )


def apply_corrections(run: Run, orders: DataFrame) -> int:
    """Apply the latest date and amounts to existing orders; return the number of facts updated or moved.

    ``orders`` has one conformed row per feed and order. Each order's latest fact gets the correction
    and the run timestamp, and its stale facts from previous order dates are retracted. A fact whose
    date changes moves from its old quarter partition to the new one in a single commit.
    """
    fact_table = run.table("core_fact")
    if fact_table.is_empty():
        return 0
    corrections = orders.filter(all_not_null(AMOUNT_COLUMNS)).selectExpr(
        "source_entity",
        "order_src_id AS order_id",
        *(f"{name} AS new_{name}" for name in _CORRECTED_COLUMNS),
    )
    time_dim = (
        run.table("core_time")
        .read()
        .selectExpr("order_date AS new_order_dt", "time_id AS new_time_id")
    )
    action = (
        when(col("transaction_id") != col("newest_id"), "retracted")
        .when(col("order_dt") != col("new_order_dt"), "moved")
        .when(any_column_differs(AMOUNT_COLUMNS, "new_"), "updated")
    )
    with run.step("correct_core_fact") as step:
        batch = UpsertBatch.stage(step.scratch, corrections, _ORDER_KEY)
        existing = batch.candidates_in(fact_table).selectExpr(
            "transaction_id", *_ORDER_KEY, *_CORRECTED_COLUMNS
        )
        bloom_filter = KeyBloomFilter.of_shared(
            step.scratch, batch.rows, existing, _ORDER_KEY
        )
        matched = step.scratch.stage(
            join_lookup(
                bloom_filter.passing(existing),
                bloom_filter.passing(batch.rows),
                _ORDER_KEY,
                "inner",
            )
        ).rows
        latest_ids = matched.groupBy(*_ORDER_KEY).agg(
            F.max("transaction_id").alias("newest_id")
        )
        changes = (
            join_lookup(matched, latest_ids, _ORDER_KEY)
            .withColumn("action", action)
            .filter("action IS NOT NULL")
        )
        outdated = OutdatedRows.stage(
            step.scratch,
            fact_table,
            ["transaction_id"],
            changes.drop(*_ORDER_KEY, *AMOUNT_COLUMNS, "newest_id"),
        )

        df = outdated.rows().filter("action != 'retracted'")
        df = join_lookup(
            df, *build_surrogate_key_lookup(time_dim, ["new_order_dt"], "new_time_id")
        )
        df = df.withColumns(
            {name: col(f"new_{name}") for name in _CORRECTED_COLUMNS}
            | {"insert_dt": run.stamp}
        )
        df = update_where(
            df,
            col("action") == "moved",
            {"time_id": coalesce("new_time_id", lit(FIRST_KEY))},
        )
        counts = outdated.replace(df)
        step.rows = counts["updated"] + counts["moved"]
        step.details.update(
            moved=counts["moved"],
            retracted=outdated.count - step.rows,
            rewritten_quarters=len(outdated.partitions),
        )
    return step.rows


def deduplicate_geo_dimension(run: Run) -> DataFrame:
    """Keep the highest surrogate key for each location and return the facts that were remapped to it.

    Facts are updated before the dimension, so referential integrity holds throughout.
    """
    table = run.table("core_geo")
    geo_dim = table.read()
    key_mapping = join_lookup(
        geo_dim,
        geo_dim.groupBy(*GEO_COLUMNS).agg(F.max("geo_id").alias("new_geo_id")),
        GEO_COLUMNS,
    )
    duplicates = materialize(
        key_mapping.filter("geo_id != new_geo_id").select(
            "geo_id", "new_geo_id", *GEO_COLUMNS
        )
    ).rows
    remapped = _remap_fact_keys(run, "geo_id", duplicates, on="geo_id")
    with run.step("merge_core_geo") as step:
        step.rows = table.replace(
            table.with_defaults(key_mapping.filter("geo_id = new_geo_id"), "unchanged")
        )["unchanged"]
    return remapped.selectExpr(
        "transaction_id", "geo_id AS old_geo_id", "new_geo_id AS geo_id", *GEO_COLUMNS
    )


def repair_time_keys(run: Run) -> DataFrame:
    """Align each core fact's time key with its order date and return the facts that were remapped.

    Facts get a fallback key when their date is not in the time dimension yet, so reports that use
    the dimension assign them to the wrong period. Missing dates are loaded first.
    """
    load_days(run, run.table("core_fact").read())
    time_dim = (
        run.table("core_time")
        .read()
        .selectExpr("order_date AS order_dt", "time_id AS new_time_id")
    )
    remapped = _remap_fact_keys(
        run,
        "time_id",
        build_surrogate_key_lookup(time_dim, ["order_dt"], "new_time_id").table,
        on="order_dt",
    )
    return remapped.selectExpr(
        "transaction_id", "order_dt", "time_id AS old_time_id", "new_time_id AS time_id"
    )


def _remap_fact_keys(run: Run, key: str, key_mapping: DataFrame, on: str) -> DataFrame:
    """Set each fact's ``key`` to ``new_<key>`` from ``key_mapping``; return the affected facts before the update."""
    fact_table = run.table("core_fact")
    key_changed = col(key) != col(f"new_{key}")
    with run.step(f"repoint_core_fact_{key}") as step:
        old_keys = fact_table.read().select("transaction_id", "order_dt", key)
        affected = join_lookup(old_keys, key_mapping, [on], "inner").filter(key_changed)
        partitions = get_quarter_partitions(affected)
        df = join_lookup(
            fact_table.read(partitions), key_mapping.select(on, f"new_{key}"), [on]
        ).withColumn("action", lit("kept"))
        df = update_where(
            df, key_changed, {key: col(f"new_{key}"), "action": lit("updated")}
        )
        step.rows = fact_table.replace_partitions(
            df, partitions, clustered=fits_broadcast(key_mapping)
        )["updated"]
    return affected
