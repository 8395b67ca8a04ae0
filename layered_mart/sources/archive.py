"""Reader for a Parquet archive of raw feeds, raw CSV lines and a warehouse export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from layered_mart.schemas import (
    CORE_DIMENSIONS,
    CSV_LINE_SCHEMA,
    DIMENSIONS,
    LAYOUTS,
    RUN_LOG_SCHEMA,
    to_ddl,
)
from layered_mart.sources.feeds import FEEDS, Feed

ARCHIVED_COLUMNS = {
    **{
        name: LAYOUTS[name].columns
        for name in (*CORE_DIMENSIONS, "core_fact", "mart_fact")
    },
    **{f"{feed.name}_feed": feed.line_columns for feed in FEEDS},
    "csv_lines": CSV_LINE_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
}


@dataclass(frozen=True)
class Archive:
    """Reads each table from a ``<name>.parquet`` file or directory using its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(ARCHIVED_COLUMNS[name])).parquet(
            self.path(name)
        )

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def feed(self, feed: Feed) -> DataFrame:
        return self.table(f"{feed.name}_feed")

    def feeds(self) -> dict[Feed, DataFrame]:
        return {feed: self.feed(feed) for feed in FEEDS}

    def dimensions(self) -> dict[str, DataFrame]:
        """Return the six core dimensions, keyed by dimension name (the prefix of the key column)."""
        return {name: self.table(f"core_{name}") for name in DIMENSIONS}
