"""Tests for core layer loads: stored rows, run logs and idempotency."""

from functools import partial

import pytest

from layered_mart.plans import core_dimensions as dimensions
from layered_mart.plans.core_facts import (
    FIRST_MEMBER_FALLBACK,
    LOSSLESS,
    FactRules,
    load_core_facts,
)
from layered_mart.plans.late_members import resolve_unknown_members
from layered_mart.plans.products import (
    build_compacted_history,
    read_history_with_suppliers,
    load_latest_products,
    load_product_variants,
)
from layered_mart.plans.quarters import record_quarters
from layered_mart.plans.repairs import (
    apply_corrections,
    deduplicate_geo_dimension,
    name_unknown_branches,
    repair_time_keys,
)
from layered_mart.plans.warehouse import LoadError
from layered_mart.quality.history import find_history_violations
from layered_mart.schemas import DIMENSION_KEYS, DIMENSIONS, SUPPLIER_NATURAL_KEY
from layered_mart.session import run_concurrently
from layered_mart.sources.archive import Archive
from layered_mart.sources.feeds import GLOBAL, LOCAL, dimension_input
from tests.rows import (
    OPEN_END_DATE,
    make_delivery,
    make_fact,
    make_line,
    get_step_logs,
    start_run_at,
    store,
    values,
)

DAY = "2024-01-10"


def make_sales(spark, *lines, local=()):
    return dimension_input(
        {
            GLOBAL: make_delivery(spark, GLOBAL, *lines),
            LOCAL: make_delivery(spark, LOCAL, *local),
        }
    )


@pytest.fixture
def run(warehouse):
    return start_run_at(warehouse, "2025-01-01")


@pytest.fixture
def known_members(warehouse):
    """Seed each dimension with the member referenced by a default global feed line, using surrogate key 1."""
    member = make_line(
        1, 1, DAY, city="City", order_date=DAY, start_dt=DAY, end_dt=OPEN_END_DATE
    ) | dict.fromkeys(DIMENSION_KEYS, 1)
    run_concurrently(
        warehouse.spark,
        *(partial(store, warehouse, f"core_{name}", member) for name in DIMENSIONS),
    )


@pytest.mark.parametrize(
    ("table", "load"),
    [
        ("core_geo", dimensions.load_places),
        ("core_supplier", dimensions.load_suppliers),
        ("core_buyer", dimensions.load_buyers),
        ("core_branch", dimensions.load_branches),
        ("core_time", dimensions.load_days),
    ],
)
def test_dimension_load_is_idempotent_preserves_keys_and_logs_inserts(
    spark, warehouse, run, table, load
):
    first_line = make_line(1, 1, DAY)
    second_line = make_line(
        2,
        2,
        "2024-01-11",
        region=None,
        supplier_name="mill",
        buyer_src_id=201,
        branch_src_id=301,
    )
    load(run, make_sales(spark, first_line))
    before = values(warehouse.read(table))
    for _ in range(2):
        load(run, make_sales(spark, first_line, second_line, second_line))
    after = values(warehouse.read(table))
    assert (after[:1], len(after)) == (before, 2)
    assert [
        entry.rows_inserted for entry in get_step_logs(warehouse, f"load_{table}")
    ] == [1, 1, 0]


def test_supplier_rating_is_updated_once_and_only_on_refresh(spark, warehouse, run):
    dimensions.load_suppliers(
        run,
        make_sales(
            spark,
            make_line(1, 1, DAY, supplier_rating=2),
            make_line(2, 2, DAY, supplier_rating=9),
        ),
    )
    new_sales = make_sales(spark, make_line(3, 3, DAY, supplier_rating=5))
    dimensions.load_suppliers(run, new_sales)
    assert values(warehouse.read("core_supplier"), "supplier_rating") == [2]
    assert [dimensions.refresh_supplier_ratings(run, new_sales) for _ in range(2)] == [
        1,
        0,
    ]
    assert values(warehouse.read("core_supplier"), "supplier_rating") == [5]


def test_product_change_creates_scd2_version_and_same_day_change_overwrites_it(
    spark, warehouse
):
    loads = [
        ("2024-02-01", {}),
        ("2024-03-01 08:00", {"product_category": "Caps"}),
        ("2024-03-01 17:00", {"product_category": "Caps", "supplier_name": "Loom"}),
        ("2024-04-01", {"product_category": "Caps", "supplier_name": "Loom"}),
    ]
    for run_time, overrides in loads:
        load_latest_products(
            start_run_at(warehouse, run_time),
            make_sales(spark, make_line(1, 1, DAY, **overrides)),
        )
    history = read_history_with_suppliers(start_run_at(warehouse, "2024-04-01"))
    assert values(
        history, "start_dt", "end_dt", "is_active", "product_category", "supplier_name"
    ) == [
        ("2024-02-01", "2024-02-29", "N", "Hats", "Mill"),
        ("2024-03-01", OPEN_END_DATE, "Y", "Caps", "Loom"),
    ]
    assert (
        warehouse.table("core_product").version == len(loads) - 1
    ), "the last load changes nothing"
    (closed_folder,) = warehouse.table("core_product").folders(["closed"])
    assert "write=000002" in closed_folder
    inferred_suppliers = values(
        warehouse.read("core_supplier"), *SUPPLIER_NATURAL_KEY, "supplier_rating"
    )
    assert inferred_suppliers == [("Loom", "North", None), ("Mill", "North", None)]


def test_load_product_variants_opens_one_version_per_variant(spark, warehouse):
    hats = make_line(1, 1, DAY)
    caps = make_line(2, 2, DAY, product_category="Caps")
    loads = [
        ("2024-02-01", [hats]),
        ("2024-03-01", [hats]),
        ("2024-04-01", [hats, caps]),
    ]
    assert [
        load_product_variants(
            start_run_at(warehouse, run_time), make_sales(spark, *lines)
        )
        for run_time, lines in loads
    ] == [1, 0, 2]
    history = values(warehouse.read("core_product"), "end_dt", "product_category")
    assert history == [
        ("2024-03-31", "Hats"),
        (OPEN_END_DATE, "Caps"),
        (OPEN_END_DATE, "Hats"),
    ]


def test_history_compaction_leaves_no_violations_and_is_idempotent(spark, odd_archive):
    history = Archive(spark, odd_archive).table("core_product")
    compacted = build_compacted_history(history).select(*history.columns)
    assert values(find_history_violations(compacted)) == []
    assert values(build_compacted_history(compacted), *history.columns) == values(
        compacted
    )


def test_record_quarters_includes_empty_quarters_and_is_idempotent(warehouse, run):
    assert [
        record_quarters(run, "core", ["2024-04-01", "2023-10-01"]) for _ in range(2)
    ] == [3, 0]
    assert values(warehouse.read("core_quarters"), "partition_label") == [
        "202310",
        "202401",
        "202404",
    ]


def test_fact_load_is_idempotent_and_quarantines_rejected_rows_with_reason(
    spark, warehouse, run, known_members
):
    store(warehouse, "core_fact", make_fact(50, 1, DAY, revenue=99))
    existing_folders = warehouse.table("core_fact").folders()
    orders = make_sales(
        spark,
        make_line(1, 1, DAY),
        make_line(2, 2, DAY),
        make_line(3, 3, DAY, buyer_src_id=999),
        make_line(4, 4, DAY, profit=None),
        make_line(5, 5, DAY),
        local=[make_line(1, 2, DAY), make_line(2, 5, DAY, revenue=None)],
    )
    assert [load_core_facts(run, orders, FIRST_MEMBER_FALLBACK) for _ in range(2)] == [
        2,
        0,
    ]
    facts = values(warehouse.read("core_fact"), "order_id", "source_entity", "revenue")
    assert facts == [(1, "GLOBAL", 99), (2, "LOCAL", 10), (5, "GLOBAL", 10)]
    assert set(existing_folders) < set(warehouse.table("core_fact").folders())
    assert values(warehouse.read("rejected_core_fact"), "order_src_id", "reason") == [
        (2, "order id and date taken by another feed"),
        (3, "missing buyer_id"),
        (4, "missing profit"),
        (5, "missing revenue"),
    ]


def test_strict_fact_load_writes_nothing_on_failed_lookup(
    spark, warehouse, run, known_members
):
    with pytest.raises(LoadError, match="1 without branch_id"):
        load_core_facts(
            run,
            make_sales(
                spark, make_line(1, 1, DAY), make_line(2, 2, DAY, branch_src_id=9)
            ),
            FactRules(strict=True),
        )
    assert warehouse.table("core_fact").is_empty()


def test_lossless_load_maps_failed_lookups_to_unknown_members_and_logs_them(
    spark, warehouse, run, known_members
):
    orders = make_sales(
        spark,
        make_line(1, 1, DAY, buyer_src_id=None, revenue=None),
        local=[make_line(1, 1, DAY)],
    )
    assert load_core_facts(run, orders, LOSSLESS) == 2
    facts = values(
        warehouse.read("core_fact"), "source_entity", "buyer_id", "geo_id", "revenue"
    )
    assert facts == [("GLOBAL", -1, 1, 0), ("LOCAL", 1, -1, 10)]
    details = get_step_logs(warehouse, "load_core_fact")[0].details
    assert {name for name, count in details.items() if count} == {
        "missing_buyer_id",
        "missing_geo_id",
    }
    assert dimensions.add_unknown_members(run) == 0
    assert all(
        values(warehouse.read(f"core_{name}"), f"{name}_id") == [-1, 1]
        for name in DIMENSIONS
    )


def test_resolving_unknown_keys_to_late_arriving_members_is_idempotent(
    spark, warehouse, run, known_members
):
    late_member_line = make_line(
        2,
        2,
        DAY,
        product_src_id=101,
        buyer_src_id=None,
        supplier_name="UNKNOWN",
        supplier_country="UNKNOWN",
    )
    orders = make_sales(
        spark,
        make_line(1, 1, DAY, product_category="Caps"),
        late_member_line,
        make_line(3, 3, "2024-05-01", product_src_id=101),
    )
    load_core_facts(run, orders, LOSSLESS)
    next_run = start_run_at(warehouse, "2025-02-01")
    tables = [f"core_{name}" for name in (*DIMENSIONS, "fact")]
    key_updates = values(
        resolve_unknown_members(next_run, orders), "order_id", "column_name", "new_id"
    )
    assert [row[:2] for row in key_updates] == [
        (2, "product_id"),
        (2, "supplier_id"),
        (3, "product_id"),
        (3, "time_id"),
    ]
    product_id, supplier_id, second_product_id, time_id = (
        row[2] for row in key_updates
    )
    assert product_id == second_product_id and min(product_id, supplier_id, time_id) > 1
    columns = (
        "order_id",
        "product_id",
        "supplier_id",
        "buyer_id",
        "time_id",
        "revenue",
        "insert_dt",
    )
    assert values(warehouse.read("core_fact"), *columns) == [
        (1, 1, 1, 1, 1, 10, "2025-01-01"),
        (2, product_id, supplier_id, -1, 1, 10, "2025-02-01"),
        (3, product_id, 1, 1, time_id, 10, "2025-02-01"),
    ]
    details = {
        name: count
        for name, count in get_step_logs(warehouse, "repoint_unknown_members")[
            0
        ].details.items()
        if count
    }
    expected_counts = {
        "repointed_product_id": 2,
        "repointed_supplier_id": 1,
        "repointed_time_id": 1,
    }
    assert details == {**expected_counts, "unknown_buyer_id": 1}
    before = [values(warehouse.read(name)) for name in tables]
    assert (
        values(resolve_unknown_members(start_run_at(warehouse, "2025-03-01"), orders))
        == []
    )
    assert [values(warehouse.read(name)) for name in tables] == before


def test_corrections_move_and_delete_facts_without_rewriting_other_partitions(
    spark, warehouse, run
):
    store(warehouse, "core_time", {"time_id": 7, "order_date": DAY})
    store(
        warehouse,
        "core_fact",
        make_fact(1, 1, "2023-02-01"),
        make_fact(2, 1, "2023-05-01"),
        make_fact(3, 2, "2023-08-01"),
    )
    fact_table = warehouse.table("core_fact")
    unaffected_folders = fact_table.folders(["2023-07-01"])
    orders = make_sales(
        spark,
        make_line(1, 1, DAY, revenue=11),
        make_line(2, 2, "2023-08-01"),
        make_line(3, 3, DAY),
    )
    assert [apply_corrections(run, orders) for _ in range(2)] == [1, 0]
    assert values(
        fact_table.read(),
        "transaction_id",
        "order_dt",
        "time_id",
        "revenue",
        "insert_dt",
    ) == [
        (2, DAY, 7, 11, "2025-01-01"),
        (3, "2023-08-01", 1, 10, "2024-01-01"),
    ]
    assert (fact_table.partitions(), fact_table.version) == (
        ["2023-07-01", "2024-01-01"],
        2,
    )
    assert fact_table.folders(["2023-07-01"]) == unaffected_folders


def test_geo_deduplication_merges_members_into_highest_key(warehouse, run):
    geo_rows = (
        {"geo_id": key, "country": "Land", "city": city}
        for key, city in enumerate("AAB", start=1)
    )
    store(warehouse, "core_geo", *geo_rows)
    store(
        warehouse,
        "core_fact",
        *(make_fact(key, key, DAY, geo_id=key) for key in (1, 2, 3, 4)),
    )
    assert [values(deduplicate_geo_dimension(run)) for _ in range(2)] == [
        [(1, 1, 2, "Land", "A")],
        [],
    ]
    assert values(warehouse.read("core_fact"), "geo_id") == [2, 2, 3, 4]
    assert values(warehouse.read("core_geo"), "geo_id") == [2, 3]


def test_repair_time_keys_remaps_fallback_keys_to_order_date(warehouse, run):
    store(warehouse, "core_time", {"time_id": 1, "order_date": DAY})
    store(
        warehouse,
        "core_fact",
        make_fact(1, 1, DAY),
        make_fact(2, 2, "2024-06-01"),
        make_fact(3, 3, DAY, time_id=99),
    )
    assert [values(repair_time_keys(run), "transaction_id") for _ in range(2)] == [
        [2, 3],
        [],
    ]
    facts_with_dates = warehouse.read("core_fact").join(
        warehouse.read("core_time"), "time_id"
    )
    assert values(facts_with_dates, "transaction_id", "order_date") == [
        (1, DAY),
        (2, "2024-06-01"),
        (3, DAY),
    ]


def test_branch_rename_updates_row_in_place_and_preserves_key(spark, warehouse, run):
    dimensions.load_branches(run, make_sales(spark, make_line(1, 1, DAY)))
    dimensions.add_unknown_members(run)
    unknown_key, branch_key = values(warehouse.read("core_branch"), "branch_id")
    assert [name_unknown_branches(run) for _ in range(2)] == [1, 0]
    names = values(warehouse.read("core_branch"), "branch_id", "branch_name")
    assert names == [(unknown_key, "UNKNOWN"), (branch_key, "Branch 300")]
