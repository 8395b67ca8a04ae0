"""Refresh the recent-facts tables that dashboards poll for newly loaded data.

Each holds the facts loaded within 24 hours of the latest load, deduplicated to the latest row per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from layered_mart.operators.dedupe import latest_of_stored
from layered_mart.plans.warehouse import Run
from layered_mart.schemas import FACT_KEY, LAYOUTS
from layered_mart.storage.table import BatchMarker

RECENT_WINDOW = timedelta(hours=24)


def refresh_recent_facts(run: Run, layer: str, key: Sequence[str] = FACT_KEY) -> int:
    """Rebuild the 'core' or 'mart' recent facts from the layer's fact table, reading only recently written folders.

    ``key`` is the deduplication key under the warehouse's rules. The source table version is recorded
    with each refresh, so the refresh is skipped if the facts are unchanged and retried on the next
    run if it was interrupted.
    """
    facts = run.table(f"{layer}_fact")
    if run.table(f"{layer}_recent_fact").last_mark(layer) >= facts.version:
        return 0
    last_load_time = facts.watermark()
    recent = (
        facts.read(since=last_load_time - RECENT_WINDOW)
        if last_load_time
        else facts.read(partitions=())
    )
    return _overwrite_recent_facts(run, layer, recent, key, mark=(layer, facts.version))


def refresh_recent_facts_from(run: Run, layer: str, facts: DataFrame) -> int:
    """Rebuild a layer's recent facts from facts stored outside the warehouse."""
    last_load_time = facts.agg(F.max("insert_dt")).scalar()
    return _overwrite_recent_facts(
        run,
        layer,
        facts.filter(col("insert_dt") >= last_load_time - lit(RECENT_WINDOW)),
        FACT_KEY,
    )


def _overwrite_recent_facts(
    run: Run,
    layer: str,
    recent: DataFrame,
    key: Sequence[str],
    mark: BatchMarker | None = None,
) -> int:
    with run.step(f"refresh_{layer}_recent_fact") as step:
        deduplicated = latest_of_stored(
            step.scratch, recent, key, [LAYOUTS[f"{layer}_fact"].surrogate_key]
        )
        step.rows = run.table(f"{layer}_recent_fact").replace(deduplicated, mark=mark)[
            "inserted"
        ]
    return step.rows
