"""Test that the clean layer looks up and compares existing orders in a single scan."""

import pytest

from layered_mart.plans.increments import CleanRules, load_clean, load_source
from layered_mart.plans.warehouse import Warehouse
from layered_mart.sources.feeds import GLOBAL
from tests.rows import make_delivery, make_line, start_run_at, values
from tests.scans import reading

ORDERS = 2_000


@pytest.fixture
def large(spark_at_scale, tmp_path):
    return Warehouse(spark_at_scale, str(tmp_path / "warehouse"))


def load_delivery(warehouse, run_time, *lines):
    run = start_run_at(warehouse, run_time)
    load_source(run, GLOBAL, make_delivery(warehouse.spark, GLOBAL, *lines))
    return run


def test_quarter_without_order_date_changes_is_scanned_once(large):
    unchanged_lines = [
        make_line(order_id, order_id, "2023-01-10") for order_id in range(1, ORDERS)
    ]
    load_clean(
        load_delivery(
            large, "2024-02-01", make_line(0, 0, "2024-01-10"), *unchanged_lines
        ),
        GLOBAL,
    )
    run = load_delivery(
        large,
        "2024-05-01",
        make_line(9_000, 0, "2024-04-10"),
        make_line(9_001, ORDERS, "2024-04-10"),
    )
    with reading(large.spark) as scan_metrics:
        state = load_clean(run, GLOBAL)
    assert (state.inserted_rows, state.updated_rows, state.table_rows) == (
        1,
        1,
        ORDERS + 1,
    )
    assert ORDERS < scan_metrics["rows"] < 1.5 * ORDERS


def test_upsert_updates_only_order_date_and_handles_duplicates_and_nulls(large):
    initial_lines = (
        make_line(1, 1, "2024-01-09", region=None),
        make_line(2, 2, "2024-01-10"),
        make_line(3, 3, "2024-01-09"),
    )
    load_clean(load_delivery(large, "2024-02-01", *initial_lines), GLOBAL)
    duplicate_lines = [
        make_line(4, 1, "2024-04-10", revenue=11),
        make_line(5, 4, "2024-04-10", region="", revenue=None),
    ] * 2
    invalid_lines = make_line(6, 5, "2024-04-10", buyer_src_id=None), make_line(
        7, None, "2024-04-10"
    )
    state = load_clean(
        load_delivery(large, "2024-05-01", *duplicate_lines, *invalid_lines),
        GLOBAL,
        CleanRules(lookback_days=1),
    )
    assert (state.inserted_rows, state.updated_rows, state.rejected_rows) == (1, 2, 1)
    assert values(
        large.read("clean_global"), "order_src_id", "order_dt", "city", "revenue"
    ) == [
        (1, "2024-04-10", None, 10),
        (2, "2024-01-10", "City", 10),
        (3, "2024-01-09", "City", 10),
        (4, "2024-04-10", "", None),
    ]
