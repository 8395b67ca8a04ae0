"""The SCD Type 2 product dimension, where a change of category or supplier creates a new version.

A load compares only the open versions of incoming products. Versions are closed and opened in one
atomic commit. Previously closed versions are neither read nor rewritten, and a load with no changes
writes no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from layered_mart.functions.values import (
    all_not_null,
    any_column_differs,
    is_current_version,
    row_count,
)
from layered_mart.operators.dedupe import latest_per_key
from layered_mart.operators.lookup import (
    build_surrogate_key_lookup,
    anti_join,
    join_lookup,
    join_lookups,
)
from layered_mart.operators.merge import update_where
from layered_mart.operators.timeline import build_scd2_versions
from layered_mart.plans.core_dimensions import infer_suppliers
from layered_mart.plans.upsert import OutdatedRows
from layered_mart.plans.warehouse import Run, Step, Warehouse
from layered_mart.schemas import OPEN, PRODUCT_STATE_COLUMNS, SUPPLIER_NATURAL_KEY
from layered_mart.sources.feeds import LINE_ORDER_COLUMNS

PRODUCT_NATURAL_KEY = "product_src_id"
_KEYED_STATE_COLUMNS = (*PRODUCT_STATE_COLUMNS, "supplier_id")
# Imported history stays unpartitioned until a version is first closed.
_OPEN_VERSION_PARTITIONS = (OPEN, None)


def load_latest_products(
    run: Run, sales: DataFrame, tie_break: Sequence[str] = LINE_ORDER_COLUMNS
) -> int:
    """Maintain one open version per product in ``sales``, using the category and supplier of its latest sale.

    A version that started today is overwritten, since closing it would put its end date before its start date.
    Extra open versions are closed. The load is idempotent.
    """
    valid_sales = sales.filter(all_not_null((PRODUCT_NATURAL_KEY, "order_dt")))
    latest = latest_per_key(
        valid_sales, [PRODUCT_NATURAL_KEY], ("order_dt", *tie_break)
    ).select(PRODUCT_NATURAL_KEY, *PRODUCT_STATE_COLUMNS)
    with run.step("load_core_product") as step:
        states = _stage_with_supplier_keys(run, step, latest, valid_sales)
        current = (
            read_open_versions(run.warehouse)
            .groupBy(PRODUCT_NATURAL_KEY)
            .agg(F.max("product_id").alias("current_id"))
        )
        incoming = states.select(
            PRODUCT_NATURAL_KEY,
            *(col(name).alias(f"new_{name}") for name in _KEYED_STATE_COLUMNS),
        )
        action = (
            when(col("product_id") != col("current_id"), "closed")
            .when(~any_column_differs(PRODUCT_STATE_COLUMNS, "new_"), "kept")
            .when(col("start_dt") >= lit(run.time.date()), "overwritten")
            .otherwise("closed")
        )
        classified = update_where(
            _join_open_versions(
                run, incoming.join(current, PRODUCT_NATURAL_KEY)
            ).withColumn("action", action),
            col("action") == "overwritten",
            {name: col(f"new_{name}") for name in _KEYED_STATE_COLUMNS},
        )
        _publish(run, step, classified, states)
    return step.rows


def load_product_variants(run: Run, sales: DataFrame) -> int:
    """Open a version for each distinct combination of product, category and supplier in ``sales``.

    An open version is closed if any incoming variant differs from it. A product with multiple
    variants therefore has multiple open versions and gets new ones on every load.
    """
    variants = (
        sales.filter(all_not_null([PRODUCT_NATURAL_KEY]))
        .select(PRODUCT_NATURAL_KEY, *PRODUCT_STATE_COLUMNS)
        .distinct()
    )
    with run.step("load_core_product") as step:
        states = _stage_with_supplier_keys(run, step, variants, sales)
        # With multiple variants at least one must differ, so aggregate first to avoid join fan-out.
        incoming = states.groupBy(PRODUCT_NATURAL_KEY).agg(
            row_count().alias("variants"),
            *(F.max(name).alias(f"new_{name}") for name in PRODUCT_STATE_COLUMNS),
        )
        action = when(
            (col("variants") > 1) | any_column_differs(PRODUCT_STATE_COLUMNS, "new_"),
            "closed",
        ).otherwise("kept")
        _publish(
            run,
            step,
            _join_open_versions(run, incoming).withColumn("action", action),
            states,
        )
    return step.rows


def read_open_versions(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.table("core_product")
        .read(_OPEN_VERSION_PARTITIONS)
        .filter(is_current_version())
    )


def read_history_with_suppliers(run: Run) -> DataFrame:
    """Return all product versions with supplier name and country, which are null if the supplier is missing."""
    return with_supplier_names(
        run.table("core_product").read(), run.table("core_supplier").read()
    )


def with_supplier_names(versions: DataFrame, suppliers: DataFrame) -> DataFrame:
    return join_lookup(
        versions,
        suppliers.select("supplier_id", *SUPPLIER_NATURAL_KEY),
        ["supplier_id"],
    )


def _join_open_versions(run: Run, incoming: DataFrame) -> DataFrame:
    """Enrich open versions with their supplier names and inner join them to the ``incoming`` products."""
    open_versions = with_supplier_names(
        read_open_versions(run.warehouse), run.table("core_supplier").read()
    )
    return join_lookup(open_versions, incoming, [PRODUCT_NATURAL_KEY], "inner")


def _stage_with_supplier_keys(
    run: Run, step: Step, states: DataFrame, sales: DataFrame
) -> DataFrame:
    """Stage the product states derived from ``sales`` with supplier keys, inferring any missing suppliers."""

    def join_supplier_keys(df: DataFrame, origin: DataFrame | None = None) -> DataFrame:
        suppliers = build_surrogate_key_lookup(
            run.table("core_supplier").read(), SUPPLIER_NATURAL_KEY, "supplier_id"
        )
        return join_lookups(df, [suppliers], origin=origin)

    staged = step.scratch.stage(
        join_supplier_keys(states, sales), with_supplier=F.count("supplier_id")
    )
    if staged.figures["with_supplier"] == staged.count:
        return staged.rows
    infer_suppliers(run, staged.rows.filter("supplier_id IS NULL"))
    return join_supplier_keys(staged.rows.drop("supplier_id"))


def _publish(run: Run, step: Step, classified: DataFrame, states: DataFrame) -> None:
    """Apply each version's ``action`` and insert versions from ``states`` for products left with no open version."""
    table = run.table("core_product")
    today = run.time.date()
    open_values = {"start_dt": lit(today), "last_updated": run.stamp}
    close_values = {"end_dt": lit(today - timedelta(days=1)), "is_active": lit("N")}
    if table.is_empty():
        counts = table.append(states.withColumns(open_values))
    else:
        classified = table.with_defaults(
            update_where(classified, col("action") == "closed", close_values)
        )
        staged = step.scratch.stage(
            classified, changed=expr("count_if(action != 'kept')")
        )
        changed = staged.rows.filter("action != 'kept'")
        count = staged.figures["changed"]
        new_versions = anti_join(
            states, staged.rows.filter(is_current_version()), [PRODUCT_NATURAL_KEY]
        ).withColumns(open_values)
        outdated = OutdatedRows(
            table,
            ["product_id"],
            changed,
            _OPEN_VERSION_PARTITIONS if count else (),
            count,
        )
        rows = changed.withColumn("last_updated", run.stamp).union(
            table.with_defaults(new_versions)
        )
        counts = outdated.replace(rows, clustered=True)
    step.rows = counts["inserted"]
    step.details.update(closed=counts["closed"], overwritten=counts["overwritten"])


def build_history_by_order_date(lines: DataFrame) -> DataFrame:
    """Build SCD Type 2 history in business time, using the order date of each state change as its effective date.

    The last line for each product and date determines the product's state on that date.
    """
    valid_lines = lines.filter(
        all_not_null((PRODUCT_NATURAL_KEY, "order_dt"))
    ).withColumnRenamed("order_dt", "start_dt")
    states = latest_per_key(
        valid_lines, [PRODUCT_NATURAL_KEY, "start_dt"], LINE_ORDER_COLUMNS
    ).select(PRODUCT_NATURAL_KEY, "start_dt", *PRODUCT_STATE_COLUMNS)
    return build_scd2_versions(states, PRODUCT_NATURAL_KEY, PRODUCT_STATE_COLUMNS)


def build_compacted_history(versions: DataFrame) -> DataFrame:
    """Build a contiguous history per product, merging identical consecutive versions into the earliest one.

    End dates and active flags are recomputed. If versions share a start date, the latest is kept.
    """
    states = latest_per_key(
        versions.drop("end_dt", "is_active"),
        [PRODUCT_NATURAL_KEY, "start_dt"],
        ["product_id"],
    )
    merged = build_scd2_versions(
        states, PRODUCT_NATURAL_KEY, ("product_category", "supplier_id")
    )
    return merged.withColumnRenamed("merged_states", "merged_versions")


def compact_history(run: Run) -> int:
    """Write the compacted history to ``core_product_compacted``.

    It is stored separately from ``core_product`` because facts still reference versions removed by compaction.
    """
    with run.step("compact_core_product") as step:
        compacted = build_compacted_history(run.table("core_product").read())
        step.rows = run.table("core_product_compacted").replace(compacted)["inserted"]
    return step.rows
