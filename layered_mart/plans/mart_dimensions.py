"""Load mart dimensions from the core, reusing its surrogate keys without tracking history.

The geo, buyer, branch and time dimensions are overwritten on change (SCD Type 1). Suppliers and
product versions are insert-only.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layered_mart.operators.lookup import Lookup, join_lookups
from layered_mart.plans.upsert import read_changes_since, upsert_members
from layered_mart.plans.warehouse import Run
from layered_mart.session import run_concurrently
from layered_mart.storage.scratch import ScratchSpace
from layered_mart.storage.table import BatchMarker


def load_mart_dimensions(run: Run) -> dict[str, int]:
    """Load all six mart dimensions and return the inserted row count per table."""

    def load_in_order(*dimensions: str) -> dict[str, int]:
        return {
            f"mart_{dimension}": load_mart_dimension(run, dimension)
            for dimension in dimensions
        }

    dependency_chains = [
        ("supplier", "product"),
        ("geo",),
        ("buyer",),
        ("branch",),
        ("time",),
    ]
    results = run_concurrently(
        run.spark, *(partial(load_in_order, *chain) for chain in dependency_chains)
    )
    return {name: count for result in results for name, count in result.items()}


def load_mart_dimension(run: Run, dimension: str) -> int:
    """Incrementally merge a core dimension into the mart; return the inserted row count, excluding updates."""
    core = run.table(f"core_{dimension}")
    mart = run.table(f"mart_{dimension}")
    key = f"{dimension}_id"
    merged_version = mart.last_mark("core")
    marker = ("core", core.version)
    with run.step(f"load_mart_{dimension}") as step:
        members = _to_mart_members(
            run, dimension, read_changes_since(core, merged_version)
        )
        if merged_version >= core.version:
            counts = Counter()
        elif dimension == "product":
            counts = _add_product_versions(run, step.scratch, members, marker)
        else:
            attributes = [
                name
                for name in mart.columns
                if name not in (key, "insert_dt") and dimension != "supplier"
            ]
            counts = upsert_members(
                step.scratch, mart, members, [key], attributes, marker
            )
        step.rows = counts["inserted"]
        step.details.update(updated=counts["updated"], rejected=counts["rejected"])
    return step.rows


def merge_members_with_actions(run: Run, dimension: str) -> DataFrame:
    """Load a mart dimension and return all its members, each with its merge ``action``.

    The action is 'inserted', 'updated' or 'unchanged', or 'kept' for members absent from the core changes.
    """
    mart = run.table(f"mart_{dimension}")
    key = f"{dimension}_id"
    version = mart.version
    core_changes = read_changes_since(
        run.table(f"core_{dimension}"), mart.last_mark("core")
    )
    load_mart_dimension(run, dimension)
    members = mart.read_actions(version).join(
        core_changes.selectExpr(key, "true AS _compared"), key, "left"
    )
    return members.selectExpr(
        *mart.columns,
        "IF(action = 'kept' AND _compared, 'unchanged', action) AS action",
    )


def _add_product_versions(
    run: Run, scratch: ScratchSpace, versions: DataFrame, marker: BatchMarker
) -> Counter[str]:
    """Insert each new version as a separate member. Versions with no mart supplier are quarantined and retried."""
    mart = run.table("mart_product")
    suppliers = (
        run.table("mart_supplier").read().selectExpr("supplier_id", "true AS _held")
    )
    new = versions.join(mart.read(), "product_id", "left_anti")
    new = join_lookups(new, [Lookup(suppliers, ["supplier_id"])], origin=versions)
    reason = "IF(_held, NULL, 'unknown supplier_id') AS reason"
    new = scratch.stage(new.selectExpr("*", reason), waiting=F.count("reason"))
    if not new.figures["waiting"]:
        return mart.append(new.rows, mark=marker)
    return Counter(rejected=run.quarantine("mart_product", new.rows)) + mart.append(
        new.rows.filter("reason IS NULL")
    )


def _to_mart_members(run: Run, dimension: str, core_rows: DataFrame) -> DataFrame:
    """Select the mart columns and set ``insert_dt`` to the run time. Geo rows keep the core timestamp."""
    timestamped = (
        core_rows
        if dimension == "geo"
        else core_rows.withColumn("insert_dt", run.stamp)
    )
    return timestamped.selectExpr(*run.table(f"mart_{dimension}").columns)
