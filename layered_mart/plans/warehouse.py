"""The warehouse (a directory of tables and logs) and its runs (pipeline executions with a fixed timestamp)."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from layered_mart.functions.values import literal
from layered_mart.operators.skew import has_small_inputs
from layered_mart.plans.logs import FAILED, SUCCESS, LoadLog, RunLog
from layered_mart.schemas import LAYOUTS, TableLayout, to_ddl
from layered_mart.session import run_concurrently
from layered_mart.storage.files import BeforePublish
from layered_mart.storage.scratch import ScratchSpace
from layered_mart.storage.table import BatchMarker, Table


class LoadError(RuntimeError):
    """Raised when a strict load finds invalid rows and aborts without changes. ``bad_rows`` is their count."""

    def __init__(self, message: str, bad_rows: int):
        super().__init__(message)
        self.bad_rows = bad_rows


class Warehouse:
    """Provides access to the tables and logs under a root directory, where all state is persisted.

    The ``before_publish`` hook is called with the table name (or 'load_log') and the entry about
    to be committed. If it raises, the commit is aborted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        before_publish: Callable[[str, dict], None] | None = None,
    ):
        self.spark, self.root = spark, root.rstrip("/")
        self._before_publish = before_publish
        self._tables: dict[str, Table] = {}
        self._lock = threading.Lock()
        self.run_log = RunLog(spark, f"{self.root}/run_log")
        self.load_log = LoadLog(spark, f"{self.root}/load_log", self._gate("load_log"))

    def _gate(self, name: str) -> BeforePublish | None:
        return self._before_publish and partial(self._before_publish, name)

    def table(self, name: str, layout: TableLayout | None = None) -> Table:
        """Return a table by name. Non-standard tables require a ``layout``."""
        with self._lock:
            if name not in self._tables:
                self._tables[name] = Table(
                    self.spark,
                    f"{self.root}/{name}",
                    layout or LAYOUTS[name],
                    self._gate(name),
                )
            return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def create_views(self) -> None:
        """Register the current snapshot of every standard table and both logs as temporary views.

        Sales tables also expose ``order_quarter``; filtering on it enables partition pruning.
        """
        for name, layout in LAYOUTS.items():
            table = self.table(name)
            (
                table.read_dated() if layout.by_quarter else table.read()
            ).createOrReplaceTempView(name)
        self.run_log.read().createOrReplaceTempView("run_log")
        self.load_log.current().createOrReplaceTempView("load_log")

    def adopt(self, paths: Mapping[str, str]) -> Warehouse:
        """Initialize from existing Parquet tables, keyed by table name. Their files are never modified.

        Surrogate keys referenced by these tables are reserved, since reusing one would silently link
        an orphaned row to an unrelated new dimension member.
        """
        sales_tables = [name for name in paths if LAYOUTS[name].by_quarter]

        def adopt_dimensions() -> None:
            max_reserved_keys = self._highest_foreign_keys(paths)
            for name in paths.keys() - sales_tables:
                self.table(name).adopt(
                    paths[name], max_reserved_keys.get(LAYOUTS[name].surrogate_key, 0)
                )

        run_concurrently(
            self.spark,
            adopt_dimensions,
            *(partial(self.table(name).adopt, paths[name]) for name in sales_tables),
        )
        return self

    def _highest_foreign_keys(self, paths: Mapping[str, str]) -> dict[str, int]:
        max_keys = {key: 0 for name in paths if (key := LAYOUTS[name].surrogate_key)}
        for name, path in paths.items():
            columns = LAYOUTS[name].columns
            if foreign_keys := [key for key in list(columns)[1:] if key in max_keys]:
                max_values = (
                    self.spark.read.schema(to_ddl(columns))
                    .parquet(path)
                    .agg(*map(F.max, foreign_keys))
                    .first()
                )
                max_keys |= {
                    key: max(max_keys[key], value or 0)
                    for key, value in zip(foreign_keys, max_values)
                }
        return max_keys

    def start_run(
        self, run_time: datetime | None = None, mark: BatchMarker | None = None
    ) -> Run:
        """Start a run at ``run_time`` (default: the current UTC time). Run times must be non-decreasing."""
        return Run(
            self, run_time or datetime.now(timezone.utc).replace(tzinfo=None), mark
        )


@dataclass
class Step:
    """The metrics a step reports to the run log, and a scratch directory scoped to that step."""

    scratch: ScratchSpace
    rows: int = 0
    details: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Run:
    """A pipeline run. All rows it writes share the timestamp ``time``; streaming batches also set ``mark``."""

    warehouse: Warehouse
    time: datetime
    mark: BatchMarker | None = None

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def stamp(self) -> Column:
        return literal(self.time)

    def table(self, name: str, layout: TableLayout | None = None) -> Table:
        return self.warehouse.table(name, layout)

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """Log STARTED on entry, then SUCCESS with the step's row count or FAILED with the raised error."""
        log = self.warehouse.run_log
        start_entry = log.start(name, self.time)
        with ScratchSpace(self.spark) as scratch:
            step = Step(scratch)
            try:
                yield step
            except Exception as error:
                log.finish(
                    start_entry,
                    name,
                    self.time,
                    0,
                    f"{FAILED}: {format_error(error)}",
                    step.details,
                )
                raise
        log.finish(start_entry, name, self.time, step.rows, SUCCESS, step.details)

    def record(self, name: str, df: DataFrame) -> int:
        """Append rows to a table tracked by ``run_time``, skipping those written by a previous attempt of this run."""
        table = self.table(name)
        df = df.selectExpr(
            *(column for column in df.columns if column in table.columns)
        )
        if not self.mark and table.watermark() == self.time:
            df = df.exceptAll(self.recorded(name).selectExpr(*df.columns))
        return table.append(df.withColumn("run_time", self.stamp), mark=self.mark)[
            "inserted"
        ]

    def recorded(self, name: str) -> DataFrame:
        """Read this run's rows from a table tracked by ``run_time``."""
        return (
            self.table(name).read(since=self.time).filter(col("run_time") == self.stamp)
        )

    def quarantine(self, target: str, df: DataFrame) -> int:
        """Write rows with a rejection ``reason`` to ``rejected_<target>``, the quarantine table for ``target``."""
        rejected = df.filter("reason IS NOT NULL")
        # Without rebalancing, every task of a large scan would write its own small file.
        return self.record(
            f"rejected_{target}",
            rejected if has_small_inputs(rejected) else rejected.hint("rebalance"),
        )


def format_error(error: Exception) -> str:
    """Return the first line of the error message, without the stack trace that Spark appends."""
    return str(error).strip().partition("\n")[0] or type(error).__name__
