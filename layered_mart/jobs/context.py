"""Shared job setup: a scratch warehouse and a fixed run timestamp."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from layered_mart.plans.warehouse import Run, Warehouse
from layered_mart.schemas import CORE_DIMENSIONS, MART_DIMENSIONS
from layered_mart.sources.archive import Archive
from layered_mart.storage.scratch import new_shared_path

# A fixed run time makes job results reproducible. The plans accept any timestamp through their Run.
RUN_TIME = datetime(2025, 1, 1)


def create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_shared_path(spark, "warehouse"))


def create_run_from_archive(archive: Archive, *table_names: str) -> Run:
    """Start a run in a new warehouse seeded with the given archive tables.

    Archives have no mart dimensions, so the core dimensions, which have the same keys, are used instead.
    """
    mart_to_core = dict(zip(MART_DIMENSIONS, CORE_DIMENSIONS))
    paths = {name: archive.path(mart_to_core.get(name, name)) for name in table_names}
    return create_warehouse(archive.spark).adopt(paths).start_run(RUN_TIME)


def load_and_read_table(
    run: Run, table_name: str, load: Callable[..., object], *args
) -> DataFrame:
    """Call ``load(run, *args)`` and read the table back, with the ``action`` that the load took on each row."""
    table = run.table(table_name)
    previous_version = table.version
    load(run, *args)
    return table.read_actions(previous_version)


def with_is_new(df: DataFrame) -> DataFrame:
    """Replace ``action`` with an ``is_new`` flag that is true for inserted rows."""
    return df.selectExpr("* EXCEPT (action)", "action = 'inserted' AS is_new")
