"""Post-load data quality checks and a summary of quarantined rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from layered_mart.functions.values import row_count
from layered_mart.plans.warehouse import Warehouse
from layered_mart.quality.constraints import build_constraint_report, find_orphan_keys
from layered_mart.quality.facts import find_mart_drift, find_missing_in_mart
from layered_mart.quality.history import find_history_violations
from layered_mart.schemas import DIMENSIONS, FACT_KEY, LAYOUTS
from layered_mart.sources.feeds import union_all


def run_quality_checks(
    warehouse: Warehouse, fact_key: Sequence[str] = FACT_KEY
) -> dict[str, DataFrame]:
    """Return the violations in the core and mart layers, keyed by check. An empty DataFrame means the check passed."""
    table_names = [
        f"{layer}_{name}"
        for layer in ("core", "mart")
        for name in (*DIMENSIONS, "fact")
    ]
    tables = {name: warehouse.read(name) for name in table_names}

    def find_layer_orphans(layer: str) -> DataFrame:
        child_tables = {
            name: tables[name] for name in (f"{layer}_fact", f"{layer}_product")
        }
        return find_orphan_keys(
            child_tables, {name: tables[f"{layer}_{name}"] for name in DIMENSIONS}
        )

    return {
        "broken constraints": build_constraint_report(tables, fact_key).filter(
            "broken_rows > 0"
        ),
        "dangling keys": find_layer_orphans("core").union(find_layer_orphans("mart")),
        "faults in the product history": find_history_violations(
            tables["core_product"]
        ),
        "facts missing in the mart": find_missing_in_mart(
            tables["core_fact"], tables["mart_fact"], fact_key
        ),
        "mart facts that differ from the core": find_mart_drift(
            tables["core_fact"], tables["mart_fact"], fact_key
        ),
    }


def summarise_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return the rejected row count and the latest rejection time per table and reason."""
    rejected = union_all(
        warehouse.read(name).select(
            lit(name.removeprefix("rejected_")).alias("table_name"),
            "reason",
            "run_time",
        )
        for name in LAYOUTS
        if name.startswith("rejected_")
    )
    return rejected.groupBy("table_name", "reason").agg(
        row_count().alias("rejected_rows"), F.max("run_time").alias("last_run_time")
    )
