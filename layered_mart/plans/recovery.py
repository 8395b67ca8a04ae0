"""Crash recovery drill: inject failures at critical points in the full load and verify that it recovers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from layered_mart.plans.full_load import load_warehouse
from layered_mart.plans.logs import SUCCESS
from layered_mart.plans.warehouse import Warehouse
from layered_mart.sources.feeds import Feed

# Predicate on a table name and the journal entry about to be committed; returns True to trigger a crash.
CrashPoint = Callable[[str, dict], bool]


class SimulatedCrash(BaseException):
    """Simulate a killed process. Bypasses error handlers, so in-progress steps keep the STARTED status."""


def before_source_watermark(name: str, entry: dict) -> bool:
    """Match the point after a source table is written but before its watermark is saved."""
    return (
        name == "load_log"
        and entry["table_name"].startswith("source_")
        and entry["status"] == SUCCESS
    )


def before_mart(name: str, entry: dict) -> bool:
    """Match the point where core facts are committed and the first mart files are written but uncommitted."""
    return name.startswith("mart_")


def open_with_crash_point(
    spark: SparkSession, root: str, crash_point: CrashPoint
) -> Warehouse:
    """Open a warehouse that raises ``SimulatedCrash`` instead of committing at ``crash_point``."""

    def inject_crash(name: str, entry: dict) -> None:
        if crash_point(name, entry):
            raise SimulatedCrash(name)

    return Warehouse(spark, root, inject_crash)


def run_recovery_drill(
    spark: SparkSession,
    root: str,
    batches: Mapping[Feed, DataFrame],
    run_time: datetime,
    crash_points: Sequence[CrashPoint] = (before_source_watermark, before_mart),
) -> Warehouse:
    """Crash the load at each point in turn, run it to completion, then rerun it to verify idempotency.

    Each attempt reopens the warehouse, so recovery relies only on persisted state.
    """
    for crash_point in crash_points:
        with suppress(SimulatedCrash):
            load_warehouse(
                open_with_crash_point(spark, root, crash_point).start_run(run_time),
                batches,
            )
    load_warehouse(Warehouse(spark, root).start_run(run_time), batches)
    warehouse = Warehouse(spark, root)
    added_counts = load_warehouse(warehouse.start_run(run_time), batches)
    if changed_tables := sorted(name for name, count in added_counts.items() if count):
        raise RuntimeError(
            f"repeating a finished load added rows to {', '.join(changed_tables)}"
        )
    return warehouse
