"""Tests that core loads avoid redundant scans of the clean layer."""

from pyspark.sql.functions import col, lit

from layered_mart.plans.core_dimensions import extract_dimension_members
from layered_mart.plans.full_load import load_core, load_warehouse
from layered_mart.plans.repairs import update_rows
from layered_mart.sources.feeds import GLOBAL, LOCAL, conform, with_geo_columns
from layered_mart.storage.scratch import ScratchSpace
from tests.rows import make_delivery, make_line, start_run_at, values
from tests.scans import reading

ORDERS = 2_000


def test_reload_selects_updated_orders_from_their_partition_once(spark, warehouse):
    lines = [make_line(order_id, order_id, "2024-01-10") for order_id in range(ORDERS)]
    load_warehouse(
        start_run_at(warehouse, "2024-02-01"),
        {LOCAL: make_delivery(spark, LOCAL, *lines)},
    )
    reload_run = start_run_at(warehouse, "2024-03-01")
    update_rows(
        reload_run,
        "clean_local",
        col("order_src_id") == ORDERS - 1,
        {"product_category": lit(None)},
    )
    with reading(spark) as scan_metrics:
        insert_counts = load_core(reload_run)
    assert {name: count for name, count in insert_counts.items() if count} == {
        "core_product": 1
    }
    assert values(warehouse.read("core_product"), "product_category", "is_active") == [
        ("Hats", "N"),
        ("N/A", "Y"),
    ]
    assert ORDERS < scan_metrics["rows"] < 4 * ORDERS


def test_single_pass_member_extraction_preserves_nulls_per_dimension(spark):
    null_fields = dict.fromkeys(
        ("country", "supplier_name", "supplier_country", "branch_src_id")
    )
    duplicate_line = make_line(1, 1, "2024-01-10")
    lines = (
        duplicate_line,
        duplicate_line,
        make_line(2, 2, "2024-01-10", supplier_rating=9),
        make_line(3, 3, None, region="", **null_fields),
    )
    sales = with_geo_columns(conform({GLOBAL: make_delivery(spark, GLOBAL, *lines)}))
    with ScratchSpace(spark) as scratch:
        members = extract_dimension_members(scratch, sales)
        assert values(members["geo"], "country", "city") == [
            (None, ""),
            ("Land", "City"),
        ]
        assert values(members["supplier"], "supplier_name", "supplier_rating") == [
            (None, 4),
            ("Mill", 4),
        ]
        assert values(members["branch"], "branch_src_id") == [None, 300]
        assert values(members["time"], "order_dt") == [None, "2024-01-10"]
        assert not any(
            map(values, extract_dimension_members(scratch, sales.limit(0)).values())
        )
