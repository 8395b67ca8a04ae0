"""Tests for watermarks, logging, quarantine and failure handling in the source and clean layers."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, year

from layered_mart.plans.full_load import LoadRules, reset_watermarks
from layered_mart.plans.increments import (
    TOO_EARLY,
    CleanRules,
    SourceRules,
    load_clean,
    load_source,
    load_sources,
)
from layered_mart.plans.recovery import (
    SimulatedCrash,
    before_source_watermark,
    open_with_crash_point,
)
from layered_mart.plans.repairs import update_rows
from layered_mart.plans.warehouse import LoadError, Warehouse
from layered_mart.sources.feeds import FEEDS, GLOBAL, LOCAL
from tests.rows import make_delivery, make_line, get_step_logs, start_run_at, values


def load_source_lines(warehouse, run_time, *lines, feed=LOCAL, rules=None):
    return load_source(
        start_run_at(warehouse, run_time),
        feed,
        make_delivery(warehouse.spark, feed, *lines),
        rules,
    )


def test_first_load_seeds_log_and_quarantines_lines_without_id_or_date(warehouse):
    load_source_lines(
        warehouse,
        "2024-02-01",
        make_line(1, 1, "2024-01-10"),
        make_line(2, None, "2024-01-20"),
        make_line(3, 3, None),
    )
    history = values(
        warehouse.load_log.history(),
        "entry_no",
        "status",
        "last_order_date",
        "inserted_rows",
    )
    assert history == [(1, "PENDING", "1900-01-01", 0), (2, "SUCCESS", "2024-01-10", 1)]
    rejected = values(warehouse.read("rejected_source_local"), "line_id", "reason")
    assert rejected == [(2, "missing order_src_id"), (3, "missing order_dt")]


def test_order_on_watermark_date_loads_to_source_but_not_clean_until_reset(warehouse):
    load_source_lines(warehouse, "2024-02-01", make_line(1, 1, "2024-01-10"))
    load_clean(start_run_at(warehouse, "2024-02-01"), LOCAL)
    late, same_day, next_day = (
        make_line(order_id, order_id, f"2024-01-{order_id + 7:02d}")
        for order_id in (2, 3, 4)
    )
    state = load_source_lines(warehouse, "2024-03-01", late, same_day, next_day)
    load_clean(start_run_at(warehouse, "2024-03-01"), LOCAL)
    assert (state.inserted_rows, state.skipped_rows, state.table_rows) == (2, 1, 3)
    assert values(warehouse.read("clean_local"), "order_src_id") == [1, 4]

    reset_watermarks(warehouse, LOCAL)
    assert load_clean(start_run_at(warehouse, "2024-03-02"), LOCAL).table_rows == 3
    assert values(warehouse.read("clean_local"), "order_src_id") == [1, 3, 4]


@pytest.mark.parametrize(
    ("feed", "orders"), [(LOCAL, [1]), (GLOBAL, [1, 2])], ids=["log", "table"]
)
def test_correcting_future_date_rewinds_only_table_based_watermark(
    warehouse, feed, orders
):
    load_source_lines(warehouse, "2024-02-01", make_line(1, 1, "2042-01-10"), feed=feed)
    updates = {"order_dt": lit(date(2024, 1, 10))}
    update_rows(
        start_run_at(warehouse, "2024-02-02"),
        feed.source_table,
        year("order_dt") == 2042,
        updates,
    )
    load_source_lines(warehouse, "2024-03-01", make_line(2, 2, "2024-02-20"), feed=feed)
    assert values(warehouse.read(feed.source_table), "order_src_id") == orders


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_retry_after_crash_before_watermark_update_is_idempotent(
    spark, warehouse, feed
):
    lines = (
        make_line(1, 1, "2024-01-10"),
        make_line(2, 2, "2024-01-11"),
        make_line(3, None, "2024-01-12"),
    )
    with pytest.raises(SimulatedCrash):
        load_source_lines(
            open_with_crash_point(spark, warehouse.root, before_source_watermark),
            "2024-02-01",
            *lines,
            feed=feed,
        )
    assert warehouse.load_log.state(feed.source_table).status == "PENDING"
    state = load_source_lines(warehouse, "2024-02-01", *lines, feed=feed)
    assert (state.last_order_date, state.table_rows) == (date(2024, 1, 11), 2)
    assert values(warehouse.read(feed.source_table), "order_src_id") == [1, 2]
    assert values(warehouse.read(f"rejected_{feed.source_table}"), "line_id") == [3]
    assert [
        entry.status_message
        for entry in get_step_logs(warehouse, f"load_{feed.source_table}")
    ] == ["STARTED", "SUCCESS"]


def test_strict_source_load_raises_and_persists_failure(spark, warehouse):
    strict_rules = SourceRules(strict=True)
    load_source_lines(
        warehouse,
        "2024-02-01",
        make_line(1, 1, "2024-01-10"),
        make_line(2, 1, "2024-01-10"),
        rules=strict_rules,
    )
    with pytest.raises(LoadError, match="2 rows conflict"):
        load_source_lines(
            warehouse,
            "2024-03-01",
            make_line(3, 2, "2024-02-10"),
            make_line(4, 2, "2024-02-10", profit=None),
            rules=strict_rules,
        )
    reopened = Warehouse(spark, warehouse.root)
    state = reopened.load_log.state("source_local")
    assert (state.status, state.last_order_date, state.loaded_rows) == (
        "FAILED",
        date(2024, 1, 10),
        0,
    )
    assert (
        get_step_logs(reopened, "load_source_local")[-1].status_message
        == f"FAILED: {state.error_message}"
    )
    assert reopened.table("source_local").version == 1


def test_clean_load_logs_failure_when_strict_and_quarantines_when_lenient(warehouse):
    load_source_lines(
        warehouse,
        "2024-02-01",
        make_line(1, 1, "2024-01-10"),
        make_line(2, 2, "2024-01-11", buyer_src_id=None),
    )
    failed_state = load_clean(
        start_run_at(warehouse, "2024-02-01"), LOCAL, CleanRules(strict=True)
    )
    assert (failed_state.status, failed_state.last_order_date) == (
        "FAILED",
        date(1900, 1, 1),
    )
    assert (
        "1 orders lack" in failed_state.error_message
        and warehouse.table("clean_local").is_empty()
    )

    state = load_clean(start_run_at(warehouse, "2024-02-02"), LOCAL)
    assert (state.status, state.last_order_date, state.error_message) == (
        "SUCCESS",
        date(2024, 1, 10),
        None,
    )
    assert values(warehouse.read("rejected_clean_local"), "order_src_id", "reason") == [
        (2, "missing buyer_src_id")
    ]


def test_load_sources_loads_local_first_and_logs_one_current_row_per_table(
    spark, warehouse
):
    deliveries = {
        feed: make_delivery(spark, feed, make_line(1, 1, "2024-01-10"))
        for feed in (GLOBAL, LOCAL)
    }
    load_sources(start_run_at(warehouse, "2024-02-01"), deliveries)
    steps = values(warehouse.run_log.read(), "log_id", "procedure_name")
    assert [name for _, name in steps] == ["load_source_local", "load_source_global"]
    current_statuses = values(warehouse.load_log.current(), "table_name", "status")
    assert current_statuses == [
        ("source_global", "SUCCESS"),
        ("source_local", "SUCCESS"),
    ]


def test_unchanged_redelivered_order_is_counted_but_not_rewritten(warehouse):
    load_source_lines(
        warehouse,
        "2024-02-01",
        make_line(1, 1, "2024-01-10"),
        make_line(2, 2, "2024-01-10"),
    )
    table = warehouse.table("source_local")
    folders = table.folders()
    assert (
        load_source_lines(
            warehouse, "2024-03-01", make_line(3, 1, "2024-01-10")
        ).updated_rows
        == 1
    )
    assert (table.folders(), table.version) == (folders, 1)
    state = load_source_lines(
        warehouse,
        "2024-04-01",
        make_line(4, 1, "2024-01-10"),
        make_line(5, 3, "2024-01-11"),
    )
    assert (state.inserted_rows, state.updated_rows) == (1, 1)
    assert values(table.written_after(1), "order_src_id") == [3]


def test_orders_on_or_before_initial_watermark_are_quarantined_once(warehouse):
    load_source_lines(
        warehouse,
        "2024-02-01",
        make_line(1, 1, "1899-12-31"),
        make_line(2, 2, "1900-01-01"),
        make_line(3, 3, "1900-01-02"),
    )
    assert [
        load_clean(start_run_at(warehouse, f"2024-0{month}-01"), LOCAL).rejected_rows
        for month in (2, 3)
    ] == [2, 0]
    assert values(warehouse.read("rejected_clean_local"), "order_src_id", "reason") == [
        (1, TOO_EARLY),
        (2, TOO_EARLY),
    ]
    assert values(warehouse.read("clean_local"), "order_src_id") == [3]


def test_text_length_violation_quarantines_order_or_fails_strict_load(warehouse):
    too_long = make_line(
        2,
        2,
        "2024-01-10",
        location="é" * 51,
        supplier_name="x" * 47,
        supplier_country=None,
    )
    load_source_lines(
        warehouse,
        "2024-02-01",
        make_line(1, 1, "2024-01-10", location="é" * 50, state="x" * 99),
        too_long,
    )
    assert (
        load_clean(
            start_run_at(warehouse, "2024-02-01"), LOCAL, LoadRules().strictly().clean
        ).status
        == "FAILED"
    )
    assert (
        load_clean(
            start_run_at(warehouse, "2024-02-02"), LOCAL, CleanRules(text_limits=True)
        ).table_rows
        == 1
    )
    assert values(warehouse.read("rejected_clean_local"), "reason") == [
        "too long: city,supplier_src_id"
    ]
