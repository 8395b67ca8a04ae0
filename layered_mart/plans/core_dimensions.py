"""Loads for core dimensions that do not track history. Surrogate keys never change once assigned.

Each load takes sales in the ``feeds.dimension_input`` schema, deduplicates the members
before any join, and returns the number of members inserted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, when

from layered_mart.functions.dates import calendar_parts
from layered_mart.functions.values import (
    all_not_null,
    literal,
    rating_in_range,
    supplier_label,
)
from layered_mart.operators.dedupe import latest_per_key
from layered_mart.operators.lookup import anti_join, join_lookup
from layered_mart.operators.merge import update_where, update
from layered_mart.plans.warehouse import Run
from layered_mart.schemas import (
    DIMENSIONS,
    HIGH_DATE,
    LOW_DATE,
    SUPPLIER_NATURAL_KEY,
    TIMESTAMP,
    UNKNOWN,
    UNKNOWN_KEY,
)
from layered_mart.session import run_concurrently
from layered_mart.sources.feeds import LINE_ORDER_COLUMNS
from layered_mart.storage.scratch import ScratchSpace

GEO_COLUMNS = ("country", "city")
# Natural key columns in the sales data for dimensions that stay small as sales grow.
_SMALL_DIMENSION_KEYS = {
    "geo": GEO_COLUMNS,
    "supplier": SUPPLIER_NATURAL_KEY,
    "branch": ("branch_src_id",),
    "time": ("order_dt",),
}


def extract_dimension_members(
    scratch: ScratchSpace, sales: DataFrame
) -> dict[str, DataFrame]:
    """Extract the distinct geo, supplier, branch and time members in one pass.

    Each result can be passed as ``sales`` to its dimension's load. Buyers and products are excluded
    because their cardinality is too high for the shared aggregation.
    """
    key_columns = [name for key in _SMALL_DIMENSION_KEYS.values() for name in key]
    dimension = coalesce(
        *(
            when(grouping(key[0]) == 0, name)
            for name, key in _SMALL_DIMENSION_KEYS.items()
        )
    )
    grouped_sales = sales.groupingSets(
        list(_SMALL_DIMENSION_KEYS.values()), *key_columns
    )
    staged = scratch.stage(
        grouped_sales.agg(dimension.alias("dimension"), _max_valid_rating())
    ).rows
    return {
        name: staged.filter(col("dimension") == name) for name in _SMALL_DIMENSION_KEYS
    }


def load_places(run: Run, sales: DataFrame) -> int:
    """Insert new country and city pairs into the geography dimension."""
    with run.step("load_core_geo") as step:
        step.rows = _insert_new_members(
            run, "core_geo", _select_distinct_keys(sales, *GEO_COLUMNS), GEO_COLUMNS
        )
    return step.rows


def load_suppliers(run: Run, sales: DataFrame) -> int:
    """Insert new suppliers with their highest valid rating. Existing suppliers are not updated."""
    suppliers = (
        sales.groupBy(*SUPPLIER_NATURAL_KEY)
        .agg(_max_valid_rating())
        .withColumn("supplier_src_id", supplier_label())
    )
    with run.step("load_core_supplier") as step:
        step.rows = _insert_new_members(
            run, "core_supplier", suppliers, SUPPLIER_NATURAL_KEY
        )
    return step.rows


def infer_suppliers(run: Run, products: DataFrame) -> int:
    """Insert an unrated inferred member for each supplier in ``products`` that is missing from the dimension."""
    suppliers = _select_distinct_keys(products, *SUPPLIER_NATURAL_KEY).withColumn(
        "supplier_src_id", supplier_label()
    )
    with run.step("infer_core_supplier") as step:
        step.rows = _insert_new_members(
            run, "core_supplier", suppliers, SUPPLIER_NATURAL_KEY
        )
    return step.rows


def load_buyers(run: Run, sales: DataFrame) -> int:
    """Insert new buyers. The feeds have no buyer attributes, so name and country default to 'N/A'."""
    with run.step("load_core_buyer") as step:
        step.rows = _insert_new_members(
            run,
            "core_buyer",
            _select_distinct_keys(sales, "buyer_src_id"),
            ["buyer_src_id"],
        )
    return step.rows


def load_days(run: Run, sales: DataFrame) -> int:
    """Insert new order dates into the time dimension. Dates without orders are not generated."""
    dates = (
        _select_distinct_keys(sales, "order_dt")
        .toDF("order_date")
        .withColumns(calendar_parts("order_date"))
    )
    with run.step("load_core_time") as step:
        step.rows = _insert_new_members(run, "core_time", dates, ["order_date"])
    return step.rows


def load_branches(run: Run, sales: DataFrame) -> int:
    """Insert new branches and refresh ``last_updated`` on those with sales, so closed branches can be identified."""
    table = run.table("core_branch")
    key = ["branch_src_id"]
    with run.step("load_core_branch") as step:
        existing = table.read()
        incoming = _select_distinct_keys(sales, *key)
        branches = join_lookup(
            existing, incoming.withColumn("action", lit("touched")), key
        ).fillna("kept", ["action"])
        branches = update_where(
            branches, col("action") == "touched", {"last_updated": run.stamp}
        )
        new_branches = table.with_defaults(
            _with_audit_timestamps(run, anti_join(incoming, existing, key))
        )
        counts = table.replace(branches.unionByName(new_branches))
        step.rows, step.details["touched"] = counts["inserted"], counts["touched"]
    return step.rows


def refresh_supplier_ratings(run: Run, lines: DataFrame) -> int:
    """Update each existing supplier with its latest valid rating from the conformed feed lines."""
    table = run.table("core_supplier")
    valid_lines = lines.filter(
        all_not_null((*SUPPLIER_NATURAL_KEY, "order_dt")) & rating_in_range()
    )
    ratings = latest_per_key(
        valid_lines, SUPPLIER_NATURAL_KEY, ("order_dt", *LINE_ORDER_COLUMNS)
    ).select(*SUPPLIER_NATURAL_KEY, "supplier_rating")
    with run.step("refresh_supplier_ratings") as step:
        step.rows = table.replace(
            update(
                table.read(), ratings, SUPPLIER_NATURAL_KEY, {"last_updated": run.stamp}
            )
        )["updated"]
    return step.rows


def add_unknown_members(run: Run) -> int:
    """Ensure every core dimension has an unknown member (key -1) for failed lookups to reference."""
    with run.step("add_unknown_members") as step:
        step.rows = sum(
            run_concurrently(
                run.spark,
                *(partial(_add_unknown_member, run, name) for name in DIMENSIONS),
            )
        )
    return step.rows


def _add_unknown_member(run: Run, dimension: str) -> int:
    """Insert the unknown member if missing. Its source id or date is null so it never matches source data."""
    table = run.table(f"core_{dimension}")
    key = f"{dimension}_id"
    type_defaults = {"string": UNKNOWN, TIMESTAMP: run.time}
    column_defaults = {key: UNKNOWN_KEY, "supplier_id": UNKNOWN_KEY}
    column_defaults |= {"start_dt": LOW_DATE, "end_dt": HIGH_DATE, "is_active": "Y"}
    values = {
        name: column_defaults.get(name, type_defaults.get(dtype))
        for name, dtype in table.layout.columns.items()
    }
    member = run.spark.range(1, numPartitions=1).select(
        *(literal(value).alias(name) for name, value in values.items())
    )
    return table.append(
        member.join(table.read().filter(f"{key} = {UNKNOWN_KEY}"), key, "left_anti")
    )["inserted"]


def _max_valid_rating() -> Column:
    return F.max(when(rating_in_range(), col("supplier_rating"))).alias(
        "supplier_rating"
    )


def _select_distinct_keys(sales: DataFrame, *natural_key: str) -> DataFrame:
    return sales.selectExpr(*natural_key).filter(all_not_null(natural_key)).distinct()


def _with_audit_timestamps(run: Run, members: DataFrame) -> DataFrame:
    return members.withColumns(dict.fromkeys(("insert_dt", "last_updated"), run.stamp))


def _insert_new_members(
    run: Run, table_name: str, members: DataFrame, natural_key: Sequence[str]
) -> int:
    table = run.table(table_name)
    existing_members = table.read().filter(
        f"{table.layout.surrogate_key} != {UNKNOWN_KEY}"
    )
    return table.append(
        _with_audit_timestamps(run, anti_join(members, existing_members, natural_key))
    )["inserted"]
