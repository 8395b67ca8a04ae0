"""Tests for the data that mart loads write, log and leave unchanged."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from layered_mart.functions.dates import calendar_parts
from layered_mart.plans.mart_dimensions import (
    load_mart_dimension,
    merge_members_with_actions,
)
from layered_mart.plans.mart_facts import (
    audit_next_merge,
    backfill_quarters,
    load_mart_facts,
    repair_mart_facts,
)
from layered_mart.plans.recent import refresh_recent_facts
from layered_mart.plans.repairs import update_rows
from layered_mart.plans.warehouse import Warehouse
from layered_mart.quality.facts import find_mart_drift, find_missing_in_mart
from tests.rows import make_fact, get_step_logs, start_run_at, store, values

MART_LOADED = "2024-06-01"
CORE_LOADED = "2024-07-01"


@pytest.fixture
def run(warehouse):
    return start_run_at(warehouse, "2025-01-01")


@pytest.fixture
def lagging_mart(warehouse):
    store(warehouse, "mart_time", {"time_id": 7, "order_date": "2024-10-01"})
    store(warehouse, "mart_product", {"product_id": 1})
    store(
        warehouse,
        "mart_fact",
        make_fact(1, 1, "2024-01-01", MART_LOADED),
        make_fact(2, 2, "2024-04-01", MART_LOADED),
        make_fact(3, 2, "2024-04-01", MART_LOADED, shipping_type="Air"),
        make_fact(4, 3, "2024-04-02", MART_LOADED),
        make_fact(5, 9, "2024-04-03", MART_LOADED),
    )
    store(
        warehouse,
        "core_fact",
        make_fact(1, 1, "2024-01-01", CORE_LOADED),
        make_fact(2, 2, "2024-04-01", MART_LOADED, shipping_type="Air"),
        make_fact(3, 3, "2024-04-02", "2024-05-31", revenue=11),
        make_fact(4, 4, "2024-10-01", CORE_LOADED),
        make_fact(5, 5, "2024-10-02", CORE_LOADED),
        make_fact(6, 6, "2024-10-01", CORE_LOADED, product_id=9),
    )
    return warehouse.table("mart_fact")


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
@pytest.mark.parametrize(("dimension", "name"), [("buyer", "New"), ("supplier", "Old")])
def test_renamed_member_is_overwritten_only_in_scd1_dimension(
    request, tmp_path, session, dimension, name
):
    warehouse = Warehouse(request.getfixturevalue(session), str(tmp_path))
    key_col = f"{dimension}_id"
    name_col = f"{dimension}_name"
    store(warehouse, f"core_{dimension}", {key_col: 1, name_col: "Old"})
    load_mart_dimension(start_run_at(warehouse, "2024-01-01"), dimension)
    run = start_run_at(warehouse, "2024-02-01")
    update_rows(run, f"core_{dimension}", col(key_col) == 1, {name_col: lit("New")})
    store(warehouse, f"core_{dimension}", {key_col: 2, name_col: "Other"})
    assert [load_mart_dimension(run, dimension) for _ in range(2)] == [1, 0]
    members = values(
        warehouse.read(f"mart_{dimension}"), key_col, name_col, "insert_dt"
    )
    assert members == [(1, name, "2024-01-01"), (2, "Other", "2024-02-01")]
    assert warehouse.table(f"mart_{dimension}").version == 2


def test_large_dimension_appends_new_members_without_rewrite(spark_at_scale, tmp_path):
    warehouse = Warehouse(spark_at_scale, str(tmp_path))
    for key in (1, 2):
        store(warehouse, "core_buyer", {"buyer_id": key, "buyer_name": "N/A"})
        load_mart_dimension(start_run_at(warehouse, f"2024-0{key}-01"), "buyer")
    assert values(warehouse.table("mart_buyer").written_after(1), "buyer_id") == [2]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
@pytest.mark.parametrize(("name", "action"), [("Old", "unchanged"), ("New", "updated")])
def test_merge_actions_reflect_changes_in_small_and_large_dimensions(
    request, tmp_path, session, name, action
):
    warehouse = Warehouse(request.getfixturevalue(session), str(tmp_path))
    store(
        warehouse,
        "mart_buyer",
        *({"buyer_id": key, "buyer_name": "Old"} for key in (1, 2, 3)),
    )
    store(
        warehouse,
        "core_buyer",
        *(
            {"buyer_id": key, "buyer_name": name if key > 2 else "Old"}
            for key in (2, 3, 4)
        ),
    )
    members = values(
        merge_members_with_actions(start_run_at(warehouse, "2025-01-01"), "buyer"),
        "buyer_id",
        "action",
    )
    assert members == [(1, "kept"), (2, "unchanged"), (3, action), (4, "inserted")]


def test_product_version_is_quarantined_until_supplier_exists(warehouse, run):
    store(warehouse, "core_product", {"product_id": 1, "supplier_id": 5})
    assert load_mart_dimension(run, "product") == 0
    assert values(warehouse.read("rejected_mart_product"), "product_id", "reason") == [
        (1, "unknown supplier_id")
    ]
    store(warehouse, "mart_supplier", {"supplier_id": 5})
    assert [load_mart_dimension(run, "product") for _ in range(2)] == [1, 0]


def test_merge_updates_only_changed_rows_and_is_idempotent(
    warehouse, run, lagging_mart
):
    q1_folders = lagging_mart.folders(["2024-01-01"])
    assert [load_mart_facts(run) for _ in range(2)] == [2, 0]
    assert values(
        lagging_mart.read_actions(1),
        "order_id",
        "action",
        "time_id",
        "revenue",
        "insert_dt",
    ) == [
        (1, "kept", 1, 10, MART_LOADED),
        (2, "kept", 1, 10, MART_LOADED),
        (2, "updated", 1, 10, "2025-01-01"),
        (3, "kept", 1, 10, MART_LOADED),
        (4, "inserted", 7, 10, "2025-01-01"),
        (9, "kept", 1, 10, MART_LOADED),
    ]
    assert lagging_mart.folders(["2024-01-01"]) == q1_folders
    assert (lagging_mart.version, warehouse.table("mart_recent_fact").version) == (2, 1)
    assert values(warehouse.read("mart_recent_fact"), "order_id") == [2, 4]
    assert values(warehouse.read("mart_quarters"), "partition_label") == [
        "2024_01",
        "2024_04",
        "2024_07",
        "2024_10",
    ]
    rejected = values(warehouse.read("rejected_mart_fact"), "order_id", "reason")
    assert rejected == [(5, "unknown order_dt"), (6, "unknown product_id")]
    assert [
        entry.rows_inserted for entry in get_step_logs(warehouse, "load_mart_fact")
    ] == [2, 0]


def test_audit_previews_merge_and_is_stored_once_per_run(warehouse, run, lagging_mart):
    for _ in range(2):
        audit_next_merge(run, warehouse.read("core_fact"), lagging_mart.read())
    audit = values(
        warehouse.read("load_audit"), "order_quarter", "load_action", "fact_rows"
    )
    assert audit == [
        ("2024-01-01", "noop", 1),
        ("2024-04-01", "update", 1),
        ("2024-10-01", "insert", 3),
    ]


def test_backfill_overwrites_whole_quarters_and_is_idempotent(
    warehouse, run, lagging_mart
):
    q1_folders = lagging_mart.folders(["2024-01-01"])
    core_facts = warehouse.read("core_fact")
    for _ in range(2):
        backfill_quarters(run, core_facts, date(2024, 4, 1), date(2024, 9, 30))
        assert values(lagging_mart.read(), "order_id", "revenue") == [
            (1, 10),
            (2, 10),
            (3, 11),
        ]
    assert lagging_mart.folders(["2024-01-01"]) == q1_folders
    with pytest.raises(ValueError, match="whole quarters"):
        backfill_quarters(run, core_facts, date(2024, 4, 1), date(2024, 4, 30))


def test_repair_resolves_drift_and_missing_facts(warehouse, run, lagging_mart):
    dates_df = warehouse.read("core_fact").selectExpr(
        "time_id", "order_dt AS order_date", "insert_dt"
    )
    warehouse.table("mart_time").replace(
        dates_df.withColumns(calendar_parts("order_date"))
    )
    store(warehouse, "mart_product", {"product_id": 9})
    q1_folders = lagging_mart.folders(["2024-01-01"])
    core_facts = warehouse.read("core_fact")
    assert [repair_mart_facts(run, core_facts) for _ in range(2)] == [6, 0]
    repaired_df = lagging_mart.read()
    assert values(repaired_df.filter("order_id < 4"), "order_id", "fact_id") == [
        (1, 1),
        (2, 3),
        (3, 4),
    ]
    assert (
        values(find_mart_drift(core_facts, repaired_df))
        == values(find_missing_in_mart(core_facts, repaired_df))
        == []
    )
    assert lagging_mart.folders(["2024-01-01"]) == q1_folders


def test_repair_after_merge_fixes_lineage_and_preserves_foreign_keys(
    warehouse, run, lagging_mart
):
    load_mart_facts(run)
    updates = {"source_entity": lit("LOCAL"), "product_id": lit(9), "time_id": lit(99)}
    update_rows(run, "core_fact", col("order_id") == 3, updates)
    assert [
        repair_mart_facts(
            start_run_at(warehouse, "2025-02-01"), warehouse.read("core_fact")
        )
        for _ in range(2)
    ] == [3, 0]
    assert values(
        lagging_mart.read(),
        "order_id",
        "source_entity",
        "revenue",
        "product_id",
        "time_id",
    ) == [
        (1, "GLOBAL", 10, 1, 1),
        (2, "GLOBAL", 10, 1, 1),
        (3, "LOCAL", 11, 1, 1),
        (4, "GLOBAL", 10, 1, 7),
    ]
    assert values(warehouse.read("rejected_mart_fact"), "order_id") == [5, 6]


def test_recent_facts_filter_by_load_time_with_inclusive_cutoff(warehouse, run):
    load_times = [
        "2024-07-01 12:00:00",
        "2024-06-30 12:00:00",
        "2024-06-30 11:59:59.999999",
        None,
    ]
    for order_id, load_time in enumerate(load_times):
        store(
            warehouse,
            "core_fact",
            make_fact(order_id + 1, order_id, "2020-01-01", load_time),
        )
    assert [refresh_recent_facts(run, "core") for _ in range(2)] == [2, 0]
    assert values(warehouse.read("core_recent_fact"), "order_id") == [0, 1]
