"""Replay archived deliveries through an inbox to rebuild the tables a stream maintains."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, expr, lit, regexp_extract, sha2

from layered_mart.session import run_concurrently
from layered_mart.sources.feeds import FEEDS, Feed, split_by_day
from layered_mart.storage.files import Folder
from layered_mart.storage.scratch import new_shared_path

LINES_PER_PART = 500_000


def replay_daily_deliveries(
    spark: SparkSession, feeds: Mapping[Feed, DataFrame]
) -> Iterator[dict[Feed, str]]:
    """Deliver each day's lines to a new inbox, oldest day first, and yield the feed folders after each day."""
    root = Folder(spark, new_shared_path(spark, "deliveries"))

    def stage_deliveries(feed: Feed) -> list[str]:
        Folder(spark, f"{root.path}/inbox/{feed.name}").create()
        return split_by_day(feeds[feed], f"{root.path}/waiting/{feed.name}")

    days_by_feed = dict(
        zip(
            feeds,
            run_concurrently(
                spark, *(partial(stage_deliveries, feed) for feed in feeds)
            ),
        )
    )
    for day in sorted(set().union(*days_by_feed.values())):
        for feed in feeds:
            if day in days_by_feed[feed]:
                root.move(f"waiting/{feed.name}/{day}", f"inbox/{feed.name}/{day}")
        yield {feed: f"{root.path}/inbox/{feed.name}" for feed in feeds}


def restore_csv_files(lines: DataFrame) -> dict[Feed, str]:
    """Write archived lines as CSV files to a new inbox and return each feed's folder.

    Large files are split into parts, each with a header, so that no task has to hold an entire file.
    The parts' folder is named using ``hash_file_name``, since the original name may not be path-safe.
    """
    spark = lines.sparkSession
    inbox = new_shared_path(spark, "csv-inbox")
    partition_columns = ["source_entity", "file", "part"]
    data_lines = lines.filter("line_no != 1").select(
        "source_entity",
        hash_file_name("file_name").alias("file"),
        expr(f"line_no DIV {LINES_PER_PART}").alias("part"),
        "line_no",
        "line",
    )
    header_by_entity = create_map(
        *(
            lit(text)
            for feed in FEEDS
            for text in (feed.entity, ",".join(feed.file_columns))
        )
    )
    header_lines = (
        data_lines.select(*partition_columns)
        .distinct()
        .withColumn("line", header_by_entity[col("source_entity")])
    )
    all_lines = data_lines.unionByName(header_lines, allowMissingColumns=True)
    sorted_lines = all_lines.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, "line_no"
    )
    sorted_lines.drop("line_no").write.option("maxRecordsPerFile", 0).partitionBy(
        *partition_columns
    ).text(inbox)
    folders = {feed: f"{inbox}/source_entity={feed.entity}" for feed in FEEDS}
    for folder in folders.values():
        Folder(spark, folder).create()
    return folders


def hash_file_name(file_name: str) -> Column:
    return sha2(file_name, 256)


def get_archived_file_hashes(lines: DataFrame) -> DataFrame:
    """Return each distinct archived ``file_name`` with its hash in the ``token`` column."""
    return (
        lines.select("file_name")
        .distinct()
        .withColumn("token", hash_file_name("file_name"))
    )


def extract_file_hash(path: str) -> Column:
    """Extract the archived file's ``hash_file_name`` value from the path of a restored part."""
    return regexp_extract(path, r"/file=([0-9a-f]{64})/[^/]+/[^/]+$", 1)
