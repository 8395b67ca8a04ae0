"""Check that streaming results are independent of micro-batch boundaries and restarts."""

from contextlib import suppress
from functools import wraps

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from layered_mart.jobs import get_expected_sql
from layered_mart.plans.warehouse import Warehouse
from layered_mart.schemas import CORE_DIMENSIONS
from layered_mart.sources.archive import Archive
from layered_mart.sources.feeds import FEEDS, GLOBAL, LOCAL, conform
from layered_mart.streaming import csv_ingest, dimensions, orders, weeks
from layered_mart.streaming.streams import (
    process_available,
    read_csv_stream,
    read_feed_stream,
)
from tests.odd_archive import generate_edge_case_tables
from tests.rows import VALID_CSV_LINE, make_arrow_table, values
from tests.sql_check import assert_results_equal, collect_result, query

NUM_MICRO_BATCHES = 3


@pytest.fixture
def follow(spark, warehouse, tmp_path):
    """Return a function that streams the edge-case feeds in three micro-batches, restarting the query for each.

    The second batch fails twice: after its first table is committed, and after all tables are committed.
    """

    def run_stream(
        apply_batch, transform=lambda streams: streams[GLOBAL], in_order=False
    ):
        for batch_id in range(NUM_MICRO_BATCHES):
            for feed in FEEDS:
                lines = generate_edge_case_tables()[f"{feed.name}_feed"]
                if in_order:
                    lines.sort(key=lambda line: line["delivered_on"])
                batch_lines = lines[
                    len(lines)
                    * batch_id
                    // NUM_MICRO_BATCHES : len(lines)
                    * (batch_id + 1)
                    // NUM_MICRO_BATCHES
                ]
                (tmp_path / feed.name).mkdir(exist_ok=True)
                pq.write_table(
                    make_arrow_table(feed.line_columns, batch_lines),
                    tmp_path / feed.name / f"{batch_id}.parquet",
                )
            stream_df = transform(
                {
                    feed: read_feed_stream(spark, feed, str(tmp_path / feed.name))
                    for feed in FEEDS
                }
            )
            if batch_id == 1:
                run_stream_with_two_failures(warehouse, stream_df, apply_batch)
            process_available(warehouse, stream_df, apply_batch)

    return run_stream


@pytest.fixture
def assert_stated_by(odd_archive):
    def assert_matches_sql(job, df):
        expected = query(odd_archive, get_expected_sql(job))
        assert_results_equal(collect_result(df.select(*expected.types)), expected)

    return assert_matches_sql


@pytest.fixture
def standing_dimensions(spark, warehouse, odd_archive):
    warehouse.adopt(
        {name: Archive(spark, odd_archive).path(name) for name in CORE_DIMENSIONS}
    )


def run_stream_with_two_failures(warehouse, stream_df, apply_batch):
    attempted_tables = []

    def fail_on_second_table(table_name, entry):
        attempted_tables.append(table_name)
        if table_name != attempted_tables[0]:
            raise OSError("power cut")

    @wraps(apply_batch)
    def apply_and_crash(run, batch):
        with suppress(OSError):
            apply_batch(run, batch)
        raise OSError("power cut")

    for commit_hook in (fail_on_second_table, None):
        with pytest.raises(StreamingQueryException, match="power cut"):
            process_available(
                Warehouse(warehouse.spark, warehouse.root, commit_hook),
                stream_df,
                apply_and_crash,
            )


def test_source_upsert(warehouse, follow, assert_stated_by):
    follow(orders.upsert_source)
    assert_stated_by("stream_source_upsert", warehouse.read("streamed_source_global"))


def test_daily_totals(warehouse, follow, assert_stated_by):
    follow(orders.update_daily_totals, conform)
    assert_stated_by("stream_daily_revenue", warehouse.read("daily_totals"))


def test_new_members(warehouse, standing_dimensions, follow, assert_stated_by):
    follow(dimensions.spot_new_members, conform)
    assert_stated_by("stream_new_members", warehouse.read("new_members"))


def test_weekly_totals_write_late_lines_to_side_table(
    warehouse, follow, assert_stated_by
):
    follow(weeks.count_weeks, in_order=True)
    totals_df = weeks.get_weekly_totals(warehouse)
    assert_stated_by("stream_weekly_lines_with_cutoff", totals_df)
    assert (
        warehouse.read("late_lines").count() == sum(values(totals_df, "late_lines")) > 0
    )


def test_each_csv_file_is_ingested_exactly_once(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = read_csv_stream(spark, {LOCAL: str(input_dir)})
    (input_dir / "a.csv").write_text(f"header\n{VALID_CSV_LINE}\n{VALID_CSV_LINE}\n")
    process_available(warehouse, stream_df, csv_ingest.land_csv_files)
    (input_dir / "b.csv").write_text(f"header\nmade-up junk\n\n{VALID_CSV_LINE}\n")
    run_stream_with_two_failures(warehouse, stream_df, csv_ingest.land_csv_files)
    for _ in range(2):
        process_available(warehouse, stream_df, csv_ingest.land_csv_files)

    def get_line_positions(table):
        return [
            (path[-5:], line_no)
            for path, line_no in values(warehouse.read(table), "file_name", "line_no")
        ]

    assert get_line_positions("csv_rows") == [("a.csv", 2), ("a.csv", 3), ("b.csv", 4)]
    assert get_line_positions("rejected_csv_rows") == [("b.csv", 2), ("b.csv", 3)]
