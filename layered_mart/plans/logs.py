"""The run log (one row per step) and the load log (per-table watermarks)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass, fields, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by

from layered_mart.operators.dedupe import latest_per_key
from layered_mart.schemas import (
    LOW_DATE,
    RUN_LOG_SCHEMA,
    TIMESTAMP,
    Columns,
    to_ddl,
    without,
)
from layered_mart.storage.files import BeforePublish, Folder, Journal
from layered_mart.storage.table import create_empty_df

PENDING = "PENDING"
STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
FULL_LOAD = "full_load"


def _read_entries(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    columns = {**columns, "entry_no": "bigint"}
    if not Folder(spark, path).has("."):
        return create_empty_df(spark, columns)
    return (
        spark.read.schema(to_ddl(columns))
        .options(recursiveFileLookup="true", mode="FAILFAST")
        .json(path)
    )


class RunLog:
    """Log the start and end of each step. A killed step keeps the STARTED status."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._journal = Journal(spark, path)

    def start(self, step: str, run_time: datetime) -> int:
        return self._journal.append(
            {
                "procedure_name": step,
                "execution_time": run_time,
                "status_message": STARTED,
            }
        )

    def finish(
        self,
        start_entry_no: int,
        step: str,
        run_time: datetime,
        row_count: int,
        status: str,
        details: dict[str, int],
    ) -> None:
        self._journal.append(
            {
                "started": start_entry_no,
                "procedure_name": step,
                "execution_time": run_time,
                "rows_inserted": row_count,
                "status_message": status,
                "details": details,
            }
        )

    def read(self) -> DataFrame:
        """Return the latest entry per step. ``log_id`` gives the write order; ``details`` holds additional counts."""
        columns = {
            **without(RUN_LOG_SCHEMA, "log_id"),
            "rows_inserted": "bigint",
            "details": "map<string,bigint>",
        }
        entries = _read_entries(
            self._spark, self._journal.path, {**columns, "started": "bigint"}
        )
        steps = entries.selectExpr(
            "entry_no AS log_id", *columns, "coalesce(started, entry_no) AS started"
        )
        return latest_per_key(steps, ["started"], ["log_id"]).drop("started")


@dataclass(frozen=True)
class LoadState:
    """The outcome of a table's latest load.

    ``table_rows`` is the row count as of ``table_version``. ``read_version`` is the last upstream version processed.
    """

    table_name: str
    status: str = PENDING
    last_order_date: date = LOW_DATE
    run_time: datetime | None = None
    inserted_rows: int = 0
    updated_rows: int = 0
    skipped_rows: int = 0
    rejected_rows: int = 0
    table_rows: int = 0
    table_version: int = 0
    read_version: int = 0
    error_message: str | None = None

    @property
    def watermark(self) -> date | None:
        """The latest loaded order date, or None if the table is empty."""
        return self.last_order_date if self.table_rows else None

    @property
    def loaded_rows(self) -> int:
        return self.inserted_rows + self.updated_rows

    def failed(
        self, run_time: datetime, error_message: str, rejected_rows: int
    ) -> LoadState:
        """Return the state for a failed load that left the table unchanged."""
        counts = {
            "inserted_rows": 0,
            "updated_rows": 0,
            "skipped_rows": 0,
            "rejected_rows": rejected_rows,
        }
        return replace(
            self,
            status=FAILED,
            run_time=run_time,
            error_message=error_message,
            **counts,
        )


_LOAD_LOG_SCHEMA = {
    **{field.name: "bigint" for field in fields(LoadState)},
    **dict.fromkeys(("table_name", "status", "error_message"), "string"),
    "last_order_date": "date",
    "run_time": TIMESTAMP,
}


class LoadLog:
    """Track incremental load state per table. It is stored separately from the data to survive failed writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        before_publish: BeforePublish | None = None,
    ):
        self._spark = spark
        self._path = path
        self._before_publish = before_publish
        self._journals: dict[str, Journal] = {}

    def _journal(self, table_name: str) -> Journal:
        if table_name not in self._journals:
            self._journals[table_name] = Journal(
                self._spark, f"{self._path}/{table_name}", self._before_publish
            )
        return self._journals[table_name]

    def state(self, table_name: str) -> LoadState:
        """Return the table's current state, initialising it to 1900-01-01 and PENDING if none exists."""
        _, entry = self._journal(table_name).latest()
        if entry is None:
            return self.reset(table_name)
        values = {
            field.name: entry.get(field.name, field.default)
            for field in fields(LoadState)
        }
        values["last_order_date"] = date.fromisoformat(values["last_order_date"])
        values["run_time"] = values["run_time"] and datetime.fromisoformat(
            values["run_time"]
        )
        return LoadState(**values)

    def seed(self, table_names: Iterable[str]) -> None:
        """Create a PENDING entry for each table that has no state yet."""
        for name in table_names:
            self.state(name)

    def save(self, state: LoadState) -> LoadState:
        self._journal(state.table_name).append(asdict(state))
        return state

    def reset(self, table_name: str) -> LoadState:
        """Reset the watermark so the next load processes all input rows."""
        return self.save(LoadState(table_name))

    def history(self) -> DataFrame:
        """Return all saved states, numbered per table by ``entry_no``."""
        return _read_entries(self._spark, self._path, _LOAD_LOG_SCHEMA)

    def current(self) -> DataFrame:
        """Return the latest state for each table."""
        return latest_per_key(self.history(), ["table_name"], ["entry_no"]).drop(
            "entry_no"
        )

    def overview(self) -> DataFrame:
        """Return each table's watermark, status and error, with the row count of its last successful load."""
        loaded_rows = expr(
            f"max_by(inserted_rows + updated_rows, entry_no) FILTER (WHERE status != '{FAILED}')"
        )
        last = {
            name: max_by(name, "entry_no").alias(name)
            for name in ("last_order_date", "status", "error_message")
        }
        by_table = self.history().groupBy("table_name")
        return by_table.agg(
            last["last_order_date"],
            loaded_rows.alias("inserted_rows"),
            last["status"],
            last["error_message"],
        )
