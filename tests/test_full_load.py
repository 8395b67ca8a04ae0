"""Tests for the full warehouse load: pipeline steps, key stability across runs and crash recovery."""

import pytest
from pyspark.sql.functions import col, lit

from layered_mart.jobs.full_loads import full_warehouse_replay
from layered_mart.plans.full_load import build_correction_rules, load_warehouse
from layered_mart.plans.recovery import SimulatedCrash, open_with_crash_point
from layered_mart.plans.repairs import update_rows
from layered_mart.plans.warehouse import Warehouse
from layered_mart.quality.runs import find_incomplete_runs
from layered_mart.quality.warehouse import run_quality_checks
from layered_mart.schemas import DIMENSIONS
from layered_mart.sources.feeds import GLOBAL, LOCAL
from tests.odd_archive import write_archive
from tests.rows import OPEN_END_DATE, make_delivery, make_line, start_run_at, values

# A crash is injected just before each of these is committed: a table, or a load log entry ("log:" prefix).
CRASH_POINTS = (
    "source_global",
    "log:source_global",
    "log:clean_global",
    "core_product",
    "core_fact",
    "log:core_from_global",
    "mart_fact",
    "mart_recent_fact",
)


def crash_before(crash_point):
    return lambda name, entry: crash_point == (
        f"log:{entry['table_name']}" if name == "load_log" else name
    )


def test_load_recovers_from_crash_at_each_step(spark, warehouse):
    first_batch = {
        LOCAL: make_delivery(spark, LOCAL, make_line(1, 1, "2024-01-10")),
        GLOBAL: make_delivery(
            spark, GLOBAL, make_line(1, 2, "2024-01-10"), make_line(2, 3, "2024-01-11")
        ),
    }
    load_warehouse(start_run_at(warehouse, "2024-02-01"), first_batch)
    step_statuses = dict(
        values(warehouse.run_log.read(), "procedure_name", "status_message")
    )
    expected_steps = [
        f"load_{layer}_{name}"
        for layer in ("core", "mart")
        for name in (*DIMENSIONS, "fact")
    ]
    assert set(step_statuses.values()) == {"SUCCESS"} and {
        *expected_steps,
        "full_load",
    } < set(step_statuses)
    facts_before = values(warehouse.read("mart_fact"))

    new_order = make_line(
        4, 4, "2024-07-02", product_category="Caps", buyer_src_id=201, revenue=20
    )
    second_batch = {
        GLOBAL: make_delivery(
            spark, GLOBAL, make_line(3, 2, "2024-07-01", revenue=99), new_order
        )
    }
    for hour, crash_point in enumerate(CRASH_POINTS):
        crashing_warehouse = open_with_crash_point(
            spark, warehouse.root, crash_before(crash_point)
        )
        with pytest.raises(SimulatedCrash):
            load_warehouse(
                start_run_at(crashing_warehouse, f"2024-08-01 0{hour}:00"), second_batch
            )
    load_warehouse(start_run_at(warehouse, "2024-08-01 12:00"), second_batch)

    assert values(warehouse.read("mart_fact"))[:3] == facts_before
    facts = warehouse.read("mart_fact").join(
        warehouse.read("mart_product"), "product_id"
    )
    assert values(facts, "order_id", "order_dt", "revenue", "product_category") == [
        (1, "2024-01-10", 10, "Hats"),
        (2, "2024-01-10", 10, "Hats"),
        (2, "2024-07-01", 10, "Caps"),
        (3, "2024-01-11", 10, "Hats"),
        (4, "2024-07-02", 20, "Caps"),
    ]
    for layer in ("core", "mart"):
        assert values(warehouse.read(f"{layer}_recent_fact"), "order_id") == [2, 4]
        assert values(warehouse.read(f"{layer}_quarters"), "from_dt") == [
            "2024-01-01",
            "2024-04-01",
            "2024-07-01",
        ]
    assert {
        name: violations
        for name, df in run_quality_checks(warehouse).items()
        if (violations := values(df))
    } == {}
    incomplete_runs = find_incomplete_runs(warehouse.run_log.read())
    assert values(incomplete_runs, "next_complete_time") == [
        "2024-08-01 12:00:00"
    ] * len(CRASH_POINTS)


def test_replay_links_facts_to_product_version_active_at_load_time(spark, tmp_path):
    feeds = {
        "global_feed": [
            make_line(1, 1, "2024-01-10", delivered_on="2024-02-01"),
            make_line(2, 3, "2024-03-10", delivered_on="2024-04-01"),
            make_line(3, 4, "2024-01-09", delivered_on="2024-04-01"),
        ],
        "local_feed": [
            make_line(
                1, 2, "2024-02-10", delivered_on="2024-03-01", product_category="Caps"
            )
        ],
    }
    facts = full_warehouse_replay(spark, write_archive(tmp_path, feeds))
    assert values(
        facts,
        "order_id",
        "run_time",
        "product_category",
        "version_start_dt",
        "version_end_dt",
    ) == [
        (1, "2024-02-01", "Hats", "2024-02-01", "2024-02-29"),
        (2, "2024-03-01", "Caps", "2024-03-01", "2024-03-31"),
        (3, "2024-04-01", "Hats", "2024-04-01", OPEN_END_DATE),
    ]


def test_correction_rules_keep_one_fact_per_complete_order_from_latest_line(
    spark, warehouse
):
    def load_batch(run_time, *lines, local=()):
        deliveries = {
            GLOBAL: make_delivery(spark, GLOBAL, *lines),
            LOCAL: make_delivery(spark, LOCAL, *local),
        }
        load_warehouse(
            start_run_at(warehouse, run_time), deliveries, build_correction_rules()
        )

    old_line = make_line(1, 1, "2023-01-10", product_category="Caps")
    shared_line = make_line(2, 2, "2024-01-10")
    load_batch(
        "2024-02-01",
        old_line,
        shared_line,
        make_line(3, 3, "2024-01-11", buyer_src_id=None),
        local=[shared_line],
    )
    for layer in ("core", "mart"):
        assert values(warehouse.read(f"{layer}_recent_fact"), "order_id") == [1, 2, 2]
    load_batch(
        "2024-03-01",
        old_line | {"line_id": 4, "revenue": 11},
        make_line(5, 4, "2042-01-01", product_src_id=101),
    )
    load_batch(
        "2024-04-01",
        make_line(6, 3, "2024-01-11"),
        make_line(7, 4, "2024-03-02", product_src_id=101),
        make_line(8, 5, "2024-03-03"),
    )
    assert values(
        warehouse.read("mart_fact"), "order_id", "source_entity", "order_dt", "revenue"
    ) == [
        (1, "GLOBAL", "2023-01-10", 11),
        (2, "GLOBAL", "2024-01-10", 10),
        (2, "LOCAL", "2024-01-10", 10),
        (3, "GLOBAL", "2024-01-11", 10),
        (4, "GLOBAL", "2024-03-02", 10),
        (5, "GLOBAL", "2024-03-03", 10),
    ]
    assert values(warehouse.read("core_product"), "product_category") == [
        "Hats",
        "Hats",
    ]


def test_only_update_to_latest_clean_order_creates_product_version(spark, warehouse):
    other_product = {"product_src_id": 101}
    lines = (
        make_line(1, 1, "2023-01-10"),
        make_line(2, 2, "2023-01-10", **other_product),
        make_line(3, 3, "2024-01-10", **other_product),
    )
    load_warehouse(
        start_run_at(warehouse, "2024-02-01"),
        {LOCAL: make_delivery(spark, LOCAL, *lines)},
    )
    facts_before = values(warehouse.read("mart_fact"))
    update_args = col("order_src_id") < 3, {"product_category": lit("Caps")}
    update_rows(start_run_at(warehouse, "2024-02-15"), "clean_local", *update_args)
    insert_counts = [
        load_warehouse(start_run_at(warehouse, run_time), {})["mart_product"]
        for run_time in ("2024-03-01", "2024-04-01")
    ]
    assert (
        insert_counts == [1, 0] and values(warehouse.read("mart_fact")) == facts_before
    )
    assert values(
        warehouse.read("core_product"), "product_src_id", "end_dt", "product_category"
    ) == [
        (100, "2024-02-29", "Hats"),
        (100, OPEN_END_DATE, "Caps"),
        (101, OPEN_END_DATE, "Hats"),
    ]


def test_clean_load_storage_error_is_raised_and_logged(spark, warehouse):
    def simulate_disk_full(name, entry):
        if name == "clean_global":
            raise OSError("disk full")

    run = start_run_at(
        Warehouse(spark, warehouse.root, simulate_disk_full), "2024-02-01"
    )
    with pytest.raises(OSError, match="disk full"):
        load_warehouse(
            run, {GLOBAL: make_delivery(spark, GLOBAL, make_line(1, 1, "2024-01-10"))}
        )
    assert warehouse.load_log.state("clean_global").error_message == "disk full"
    assert find_incomplete_runs(warehouse.run_log.read()).count() == 1
