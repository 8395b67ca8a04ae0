"""A versioned Parquet table with atomic commits.

Plain Parquet does not support merges, and overwriting a folder exposes partially written data. Each
change is therefore written to a new folder and then committed with a small version file that lists
the table's data folders. Uncommitted writes are never visible, and a DataFrame remains a snapshot
of the version it was read from.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from layered_mart.functions.dates import trunc_to_quarter, quarter_start
from layered_mart.functions.values import sql_literal
from layered_mart.schemas import ORDER_QUARTER, Columns, TableLayout, to_ddl
from layered_mart.storage.files import BeforePublish, Journal
from layered_mart.storage.scratch import (
    COMPRESSED_WRITE_OPTIONS,
    SMALL_ROW_GROUP_OPTIONS,
    observe_metrics,
)

# The column that records each row's change type in the write that stored it.
ACTION = "action"
COUNTED_ACTIONS = (
    "inserted",
    "updated",
    "unchanged",
    "moved",
    "closed",
    "overwritten",
    "touched",
)

# A writer name and an increasing number, such as a stream and its batch id. Writes with a marker are idempotent.
BatchMarker = tuple[str, int]
Partitions = Collection[str | None]


class _DataFolder(NamedTuple):
    """A folder of Parquet files. ``watermark`` is an upper bound on its values in the layout's watermark column."""

    version: int
    folder: str
    partition: str | None
    watermark: str | None

    @property
    def is_adopted(self) -> bool:
        return not self.folder.startswith("write=")


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    parts: list[_DataFolder] = field(default_factory=list)
    highest_key: int = 0
    marks: dict[str, int] = field(default_factory=dict)
    mostly_kept: bool = False


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame that lets the optimiser eliminate the joins and unions that read it."""
    nulls_sql = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {nulls_sql} LIMIT 0")


def cluster_by_quarter(sales: DataFrame) -> DataFrame:
    """Rebalance sales by quarter so that each task writes a few large files. Spark splits skewed quarters."""
    return (
        sales.withColumn(ORDER_QUARTER, trunc_to_quarter())
        .hint("rebalance", ORDER_QUARTER)
        .drop(ORDER_QUARTER)
    )


class Table:
    """A versioned table that supports one writer at a time and any number of readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        before_publish: BeforePublish | None = None,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._versions = Journal(spark, f"{path}/versions", before_publish)

    @property
    def columns(self) -> list[str]:
        return list(self.layout.columns)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._current().number

    def is_empty(self) -> bool:
        return not self._current().parts

    def last_mark(self, writer: str) -> int:
        """Return the last batch number committed by ``writer``, or -1 if there is none."""
        return self._current().marks.get(writer, -1)

    def last_write_mostly_kept(self) -> bool:
        """Return whether the latest write copied more unmodified rows than it added or changed."""
        return self._current().mostly_kept

    def watermark(self) -> date | datetime | None:
        """Return the maximum value of the layout's watermark column, as recorded at write time."""
        max_watermark = max(
            filter(None, (part.watermark for part in self._current().parts)),
            default=None,
        )
        watermark_type = (
            date if self.layout.columns[self.layout.watermark] == "date" else datetime
        )
        return watermark_type.fromisoformat(max_watermark) if max_watermark else None

    def partitions(self) -> list[str | None]:
        """Return the non-empty partitions. Quarters are named by their first day; None means unpartitioned files."""
        return sorted({part.partition for part in self._current().parts}, key=str)

    def folders(self, partitions: Partitions | None = None) -> list[str]:
        """Return the paths of the current version's data folders."""
        return [self._path_of(part) for part in self._parts(partitions)]

    def read(
        self, partitions: Partitions | None = None, since: date | datetime | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to ``partitions`` and to watermark values at or after ``since``.

        Folders that cannot contain matching rows are pruned before file listing.
        """
        parts = self._parts(partitions)
        if since is None:
            return self._read(parts)
        recent_parts = [
            part
            for part in parts
            if part.watermark and part.watermark >= since.isoformat()
        ]
        return self._read(recent_parts).filter(
            f"{self.layout.watermark} >= {sql_literal(since)}"
        )

    def read_dated(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read sales with ``order_dt`` from ``first`` to ``last`` inclusive, scanning only the quarters in that range.

        The result includes the partition column ``order_quarter``, which allows further partition pruning.
        """
        quarters = [
            name
            for name in self.partitions()
            if str(quarter_start(first)) <= name <= str(last)
        ]
        sales = self._read(self._parts(quarters), {ORDER_QUARTER: "date"})
        return sales.filter(
            f"order_dt BETWEEN {sql_literal(first)} AND {sql_literal(last)}"
        )

    def written_after(self, version: int) -> DataFrame:
        """Read the current rows written after ``version``, including their ``action``."""
        return self._read(
            [part for part in self._current().parts if part.version > version],
            {ACTION: "string"},
        )

    def read_actions(self, version: int) -> DataFrame:
        """Read all current rows with ``action``: the stored value if written after ``version``, otherwise 'kept'."""
        older_rows = self._read(
            [part for part in self._current().parts if part.version <= version]
        )
        return self.written_after(version).unionByName(
            older_rows.withColumn(ACTION, lit("kept"))
        )

    def with_defaults(self, rows: DataFrame, action: str = "inserted") -> DataFrame:
        """Select and cast the table's columns and ``action`` by name, using defaults for any missing from ``rows``."""
        columns = {**self.layout.columns, ACTION: "string"}
        if rows.dtypes == list(columns.items()):
            return rows
        defaults = {
            self.layout.surrogate_key: None,
            ACTION: action,
            **self.layout.defaults,
        }
        values = {name: sql_literal(value) for name, value in defaults.items()} | {
            name: name for name in rows.columns
        }
        if missing_columns := [name for name in columns if name not in values]:
            raise ValueError(f"rows for {self.path} lack {', '.join(missing_columns)}")
        return rows.selectExpr(
            *(
                f"CAST({values[name]} AS {dtype}) AS {name}"
                for name, dtype in columns.items()
            )
        )

    def append(
        self,
        rows: DataFrame,
        *,
        mark: BatchMarker | None = None,
        clustered: bool = False,
    ) -> Counter[str]:
        """Append rows and return their counts by action; rows without an ``action`` count as 'inserted'.

        Set ``clustered`` if each task already holds only a few quarters, to skip the shuffle
        that otherwise prevents small files.
        """
        return self._change(rows, lambda part: True, mark, clustered)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Partitions,
        *,
        mark: BatchMarker | None = None,
        clustered: bool = False,
    ) -> Counter[str]:
        """Drop ``partitions`` and append ``rows``, which may belong to any partition, in a single commit."""
        return self._change(
            rows, lambda part: part.partition not in partitions, mark, clustered
        )

    def replace(
        self, rows: DataFrame, *, mark: BatchMarker | None = None
    ) -> Counter[str]:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._change(rows, lambda part: False, mark, clustered=False)

    def adopt(self, path: str, max_reserved_key: int = 0) -> None:
        """Use existing Parquet data as the table's content. The source files are never modified.

        A dimension references the files in place, and new surrogate keys start above both its existing
        keys and ``max_reserved_key``. A sales table is copied into quarterly partitions.
        """
        if self.layout.by_quarter or self.layout.watermark:
            self.replace(
                self.spark.read.schema(to_ddl(self.layout.columns)).parquet(path)
            )
        else:
            snapshot = self._current()
            self._publish(
                snapshot,
                [_DataFolder(snapshot.number + 1, path, None, None)],
                max(snapshot.highest_key, max_reserved_key),
            )

    def _current(self) -> _TableVersion:
        number, entry = self._versions.latest()
        if entry is None:
            return _TableVersion()
        parts = [_DataFolder(*part) for part in entry["parts"]]
        return _TableVersion(
            number,
            parts,
            entry["highest_key"],
            entry["marks"],
            entry.get("mostly_kept", False),
        )

    def _parts(self, partitions: Partitions | None) -> list[_DataFolder]:
        return [
            part
            for part in self._current().parts
            if partitions is None or part.partition in partitions
        ]

    def _path_of(self, part: _DataFolder) -> str:
        return part.folder if part.is_adopted else f"{self.path}/{part.folder}"

    def _read(
        self, parts: list[_DataFolder], extra_columns: Columns | None = None
    ) -> DataFrame:
        columns = {**self.layout.columns, **(extra_columns or {})}
        if not parts:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns))
        paths = map(self._path_of, parts)
        if self.layout.by_quarter and ORDER_QUARTER in columns:
            return reader.option("basePath", self.path).parquet(*paths).drop("write")
        return reader.parquet(*paths)

    def _change(
        self,
        rows: DataFrame,
        should_retain: Callable[[_DataFolder], bool],
        mark: BatchMarker | None,
        clustered: bool,
    ) -> Counter[str]:
        if mark and self.last_mark(mark[0]) >= mark[1]:
            return Counter()
        snapshot = self._current()
        rows = self.with_defaults(rows)
        if self.layout.by_quarter and not clustered:
            rows = cluster_by_quarter(rows)
        highest_key = self._highest_key(snapshot)
        folder = f"write={snapshot.number + 1:06d}_{uuid.uuid4().hex[:12]}"
        metrics = self._write(rows, f"{self.path}/{folder}", highest_key + 1)
        parts = [
            *filter(should_retain, snapshot.parts),
            *self._written_parts(snapshot.number + 1, folder, metrics),
        ]
        if parts != snapshot.parts or mark:
            mostly_kept = 2 * sum(metrics["actions"]) < metrics["row_count"]
            self._publish(
                snapshot,
                parts,
                max(highest_key, metrics["highest_key"] or 0),
                mark,
                mostly_kept,
            )
        return Counter(dict(zip(COUNTED_ACTIONS, metrics["actions"])))

    def _highest_key(self, snapshot: _TableVersion) -> int:
        """Return the highest surrogate key ever assigned, so that the keys of deleted rows are not reused."""
        key_column = self.layout.surrogate_key
        newly_adopted = [
            part
            for part in snapshot.parts
            if part.is_adopted and part.version == snapshot.number
        ]
        if not (key_column and newly_adopted):
            return snapshot.highest_key
        return max(
            self._read(newly_adopted).agg(F.max(key_column)).first()[0] or 0,
            snapshot.highest_key,
        )

    def _write(self, rows: DataFrame, path: str, first_key: int) -> dict:
        """Write the rows in one Spark job and return the metrics needed for the version file."""
        key_column = self.layout.surrogate_key
        counts_sql = ", ".join(
            f"count_if({ACTION} = '{action}')" for action in COUNTED_ACTIONS
        )
        metrics = {
            "actions": expr(f"array({counts_sql})"),
            "highest_key": expr(f"max({key_column or 0})"),
            "watermark": expr(f"max({self.layout.watermark or 'CAST(NULL AS DATE)'})"),
        }
        partition_column, partition_sql = self.layout.partition or (None, None)
        if partition_column:
            day_sql = "order_dt" if self.layout.watermark == "order_dt" else "NULL"
            metrics["days"] = expr(
                f"CAST(collect_set(array({partition_column}, {day_sql})) AS ARRAY<ARRAY<STRING>>)"
            )
            rows = rows.withColumn(partition_column, expr(partition_sql))
        if key_column:
            # Each task assigns surrogate keys from a separate range. Because this happens in the
            # write stage, a retried task replaces all of its keys together with its files.
            rows = rows.withColumn(
                key_column,
                expr(
                    f"coalesce({key_column}, {first_key}L + monotonically_increasing_id())"
                ),
            )
        rows, observation = observe_metrics(rows, metrics)
        if self.layout.by_quarter:
            # Spark already sorts by partition. Also sorting by order id lets Parquet skip pages on id range filters.
            rows = rows.sortWithinPartitions(
                partition_column,
                *{"order_src_id", "order_id"}.intersection(rows.columns),
            )
        # Spark chooses broadcast joins by file size, so dimensions keep the default compression.
        options = (
            COMPRESSED_WRITE_OPTIONS
            if "order_dt" in self.layout.columns
            else SMALL_ROW_GROUP_OPTIONS
        )
        rows.write.options(**options).parquet(path, partitionBy=partition_column)
        return observation.get

    def _written_parts(
        self, version: int, folder: str, metrics: dict
    ) -> list[_DataFolder]:
        watermark = metrics["watermark"].isoformat() if metrics["watermark"] else None
        if not self.layout.partition:
            return (
                [_DataFolder(version, folder, None, watermark)]
                if metrics["row_count"]
                else []
            )
        return [
            _DataFolder(
                version,
                f"{folder}/{self.layout.partition[0]}={partition}",
                partition,
                last_day or watermark,
            )
            for partition, last_day in dict(sorted(metrics["days"])).items()
        ]

    def _publish(
        self,
        snapshot: _TableVersion,
        parts: list[_DataFolder],
        highest_key: int,
        mark: BatchMarker | None = None,
        mostly_kept: bool = False,
    ) -> None:
        marks = {**snapshot.marks, **dict([mark] if mark else [])}
        entry = {
            "parts": parts,
            "highest_key": highest_key,
            "marks": marks,
            "mostly_kept": mostly_kept,
        }
        self._versions.append(entry, snapshot.number)
