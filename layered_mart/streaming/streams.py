"""Streams of arriving files, and running a batch function over them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from layered_mart.plans.warehouse import Run, Warehouse
from layered_mart.schemas import to_ddl
from layered_mart.sources.csv_files import text_lines
from layered_mart.sources.feeds import Feed, union_all

# A backlog is worked off in batches of this size.
BATCH_BYTES = 256 * 2**30

BatchFunction = Callable[[Run, DataFrame], object]


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    # By default Spark ignores a file that is a week older than the newest, which a late copy may well be.
    return spark.readStream.options(
        recursiveFileLookup="true", maxFileAge="36500d", **limit
    )


def read_feed_stream(
    spark: SparkSession, feed: Feed, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """The lines of the Parquet files that arrive under a folder or pattern."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(to_ddl(feed.line_columns))
        .parquet(path)
    )


def read_csv_stream(
    spark: SparkSession, folders: Mapping[Feed, str], files_per_batch: int | None = None
) -> DataFrame:
    """The raw lines of the CSV files that arrive in each feed's folder."""
    return union_all(
        text_lines(_build_stream_reader(spark, files_per_batch), feed, folder)
        for feed, folder in folders.items()
    )


def start_stream(
    warehouse: Warehouse,
    rows: DataFrame,
    apply_batch: BatchFunction,
    every: str | None = None,
) -> StreamingQuery:
    """Apply a batch function to arriving rows: at an interval such as '1 minute', or else until none are left.

    Progress is saved in the warehouse under the function's name, and a later call resumes from it.
    """
    name = apply_batch.__name__

    def on_batch(batch: DataFrame, batch_no: int) -> None:
        apply_batch(warehouse.start_run(mark=(name, batch_no)), batch)

    writer = rows.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def process_available(
    warehouse: Warehouse, rows: DataFrame, apply_batch: BatchFunction
) -> None:
    """Process everything that has arrived since the last call, and stop."""
    start_stream(warehouse, rows, apply_batch).awaitTermination()
