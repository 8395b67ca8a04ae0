"""Handle late-arriving dimensions by loading missing members and updating the facts' foreign keys."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from layered_mart.functions.dates import collect_quarters
from layered_mart.operators.sieve import KeyBloomFilter
from layered_mart.plans.core_dimensions import (
    load_branches,
    load_buyers,
    load_days,
    load_places,
    load_suppliers,
)
from layered_mart.plans.core_facts import LOSSLESS, with_dimension_keys
from layered_mart.plans.products import load_latest_products
from layered_mart.plans.upsert import OutdatedRows
from layered_mart.plans.warehouse import Run
from layered_mart.schemas import DIMENSION_KEYS, MEASURE_COLUMNS, UNKNOWN_KEY
from layered_mart.session import run_concurrently
from layered_mart.storage.scratch import materialize


def resolve_unknown_members(
    run: Run, orders: DataFrame, loaded_since: datetime | None = None
) -> DataFrame:
    """Load missing dimension members and resolve unknown foreign keys in the core facts.

    ``orders`` supplies the members, with one row per feed and order in the ``dimension_input`` schema.
    Only facts loaded at or after ``loaded_since`` are checked. A key stays unknown if its order has no
    source id for it. Updated facts get the run time as ``insert_dt``; their other columns are unchanged.
    Returns one row per resolved key: the fact's ``source_entity`` and ``order_id``, ``column_name`` and ``new_id``.
    """
    facts = run.table("core_fact")
    with run.step("repoint_unknown_members") as step:
        unknown = facts.read(since=loaded_since).filter(
            f"{UNKNOWN_KEY} IN ({', '.join(DIMENSION_KEYS)})"
        )
        order_attrs = orders.withColumnRenamed("order_src_id", "order_id").drop(
            *MEASURE_COLUMNS
        )
        order_attrs = KeyBloomFilter.of_keys(
            step.scratch, order_attrs, unknown.select(*LOSSLESS.key)
        ).passing(order_attrs)
        unresolved = unknown.select(
            "transaction_id", *LOSSLESS.key, *DIMENSION_KEYS
        ).join(order_attrs, list(LOSSLESS.key))
        unresolved = step.scratch.stage(unresolved, compact=True).rows
        _add_missing_members(run, unresolved)

        with_old_keys = unresolved.withColumnsRenamed(
            {key: f"old_{key}" for key in DIMENSION_KEYS}
        )
        resolved = with_dimension_keys(run.warehouse, with_old_keys)
        new_keys = {
            f"new_{key}": expr(f"IF(old_{key} = {UNKNOWN_KEY}, {key}, NULL)")
            for key in DIMENSION_KEYS
        }
        changes = resolved.withColumns(new_keys).dropna(
            how="all", subset=list(new_keys)
        )
        changes = materialize(
            changes.select("transaction_id", *LOSSLESS.key, *new_keys),
            quarters=collect_quarters(),
            **{f"repointed_{key}": F.count(f"new_{key}") for key in DIMENSION_KEYS},
        )
        if changes.count:
            key_updates = changes.rows.select("transaction_id", *new_keys)
            outdated = OutdatedRows(
                facts,
                ["transaction_id"],
                key_updates,
                changes.figures["quarters"],
                changes.count,
            )
            outdated = outdated.sifted(step.scratch)
            values = {key: coalesce(f"new_{key}", key) for key in DIMENSION_KEYS} | {
                "insert_dt": run.stamp
            }
            step.rows = outdated.replace(
                facts.with_defaults(outdated.rows().withColumns(values), "updated")
            )["updated"]
        unknown_count_exprs = (
            f"count_if({key} = {UNKNOWN_KEY}) AS unknown_{key}"
            for key in DIMENSION_KEYS
        )
        step.details.update(
            facts.read(since=loaded_since)
            .selectExpr(*unknown_count_exprs)
            .first()
            .asDict()
        )
        step.details.update(
            {
                name: count
                for name, count in changes.figures.items()
                if name.startswith("repointed_")
            }
        )
    new_key_columns = [col(f"new_{key}").alias(key) for key in DIMENSION_KEYS]
    unpivoted = changes.rows.unpivot(
        ["source_entity", "order_id"], new_key_columns, "column_name", "new_id"
    )
    return unpivoted.filter("new_id IS NOT NULL")


def _add_missing_members(run: Run, unresolved: DataFrame) -> None:
    """Load each dimension only from orders with an unknown key for it, leaving existing members unchanged."""

    def filter_unresolved(dimension: str) -> DataFrame:
        return unresolved.filter(f"{dimension}_id = {UNKNOWN_KEY}").drop(
            *DIMENSION_KEYS
        )

    def load_suppliers_then_products() -> None:
        load_suppliers(run, filter_unresolved("supplier"))
        load_latest_products(
            run, filter_unresolved("product"), tie_break=("order_id", "source_entity")
        )

    loaders = {
        "geo": load_places,
        "buyer": load_buyers,
        "branch": load_branches,
        "time": load_days,
    }
    independent_loads = (
        partial(loader, run, filter_unresolved(dimension))
        for dimension, loader in loaders.items()
    )
    run_concurrently(run.spark, load_suppliers_then_products, *independent_loads)
