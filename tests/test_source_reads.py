"""Check that source loads avoid redundant scans of a delivery and account for every line."""

import pytest

from layered_mart.plans.increments import load_source
from layered_mart.plans.warehouse import Warehouse
from layered_mart.sources.feeds import LOCAL
from layered_mart.storage.scratch import materialize
from tests.rows import make_delivery, make_line, start_run_at, values
from tests.scans import reading

ORDERS = 2_000


@pytest.fixture
def large(spark_at_scale, tmp_path):
    return Warehouse(spark_at_scale, str(tmp_path / "warehouse"))


def materialize_lines(warehouse, *lines):
    return materialize(make_delivery(warehouse.spark, LOCAL, *lines)).rows


def make_old_lines(count):
    return [
        make_line(order_id, order_id, "2024-01-09")
        for order_id in range(100, 100 + count)
    ]


@pytest.mark.parametrize(
    "revenue", [None, 10, 11], ids=["alone", "beside a repeat", "beside an amendment"]
)
def test_new_orders_are_inserted_without_staging(large, revenue):
    load_source(
        start_run_at(large, "2024-02-01"),
        LOCAL,
        materialize_lines(large, make_line(1, 1, "2024-01-09")),
    )
    redelivered = [make_line(2, 1, "2024-01-09", revenue=revenue)] if revenue else []
    lines = materialize_lines(
        large,
        *redelivered,
        *(
            make_line(order_id, order_id, "2024-01-10")
            for order_id in range(100, 100 + ORDERS)
        ),
    )
    with reading(large.spark) as scan_metrics:
        state = load_source(start_run_at(large, "2024-03-01"), LOCAL, lines)
    assert (state.inserted_rows, state.updated_rows, state.skipped_rows) == (
        ORDERS,
        len(redelivered),
        0,
    )
    assert values(large.read("source_local"), "revenue") == [10] * ORDERS + [
        revenue or 10
    ]
    assert state.table_version == 2 and ORDERS < scan_metrics["rows"] < 5.5 * ORDERS


def test_replayed_delivery_needs_one_key_scan_and_one_full_scan(large):
    redated = make_line(1, 1, "2024-01-09"), make_line(2, 1, "2024-04-10")
    lines = materialize_lines(
        large, *redated, *make_old_lines(ORDERS), make_line(9_001, None, "2024-01-10")
    )
    load_source(start_run_at(large, "2024-02-01"), LOCAL, lines)
    with reading(large.spark) as scan_metrics:
        state = load_source(start_run_at(large, "2024-02-01"), LOCAL, lines)
    assert (state.inserted_rows, state.updated_rows, state.skipped_rows) == (
        0,
        1,
        ORDERS,
    )
    assert values(large.read("rejected_source_local"), "line_id") == [9_001]
    assert ORDERS < scan_metrics["rows"] < 2.5 * ORDERS


@pytest.mark.parametrize("old", [0, 100], ids=["mostly due", "mostly old"])
def test_watermark_filter_uses_latest_valid_line_per_order(large, old):
    load_source(
        start_run_at(large, "2024-02-01"),
        LOCAL,
        materialize_lines(large, make_line(1, 1, "2024-01-10")),
    )
    redated_earlier = make_line(2, 2, "2024-01-11"), make_line(3, 2, "2024-01-09")
    redated_later = (
        make_line(4, 3, "2024-01-09"),
        make_line(5, 3, "2024-01-12"),
        make_line(6, 3, None),
    )
    duplicates = [
        make_line(7, 4, "2024-01-13", state=None),
        make_line(8, 5, "2024-01-09"),
        make_line(9, None, "2024-01-09"),
    ] * 2
    lines = materialize_lines(
        large, *redated_earlier, *redated_later, *duplicates, *make_old_lines(old)
    )
    state = load_source(start_run_at(large, "2024-03-01"), LOCAL, lines)
    assert (state.inserted_rows, state.skipped_rows, state.rejected_rows) == (
        2,
        2 + old,
        3,
    )
    assert values(large.read("source_local"), "order_src_id", "line_id") == [
        (1, 1),
        (3, 5),
        (4, 7),
    ]
    assert values(large.read("rejected_source_local"), "line_id") == [6, 9, 9]


def test_delivery_without_eligible_lines_leaves_source_table_unchanged(large):
    load_source(
        start_run_at(large, "2024-02-01"),
        LOCAL,
        materialize_lines(large, make_line(1, 1, "2024-01-10")),
    )
    for lines, skipped, rejected in (
        ([], 0, 0),
        ([make_line(2, None, None)], 0, 1),
        (make_old_lines(3), 3, 0),
    ):
        state = load_source(
            start_run_at(large, "2024-03-01"), LOCAL, materialize_lines(large, *lines)
        )
        assert (state.table_version, state.skipped_rows, state.rejected_rows) == (
            1,
            skipped,
            rejected,
        )
