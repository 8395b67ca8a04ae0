"""Core fact load: replace each order's natural keys with the surrogate keys of six dimensions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit, row_number, struct, when

from layered_mart.functions.values import first_null_reason
from layered_mart.operators.lookup import (
    build_surrogate_key_lookup,
    join_lookup,
    join_lookups,
)
from layered_mart.operators.sieve import KeyBloomFilter
from layered_mart.plans.core_dimensions import GEO_COLUMNS, add_unknown_members
from layered_mart.plans.products import read_open_versions
from layered_mart.plans.warehouse import LoadError, Run, Warehouse
from layered_mart.schemas import (
    AMOUNT_COLUMNS,
    DIMENSION_KEYS,
    FACT_KEY,
    FIRST_KEY,
    LOW_DATE,
    SUPPLIER_NATURAL_KEY,
    UNKNOWN_KEY,
)

# Sales columns used as the join key for each dimension lookup.
NATURAL_KEYS = {
    "product": ("product_src_id",),
    "supplier": SUPPLIER_NATURAL_KEY,
    "buyer": ("buyer_src_id",),
    "branch": ("branch_src_id",),
    "geo": GEO_COLUMNS,
    "time": ("order_dt",),
}
_TEXT_KEYED_DIMENSIONS = ("supplier", "geo")


@dataclass(frozen=True)
class FactRules:
    """Rules for loading orders as facts. Orders still missing a dimension key or an amount are quarantined.

    key: the columns that identify a fact; orders whose key already exists are skipped.
    open_versions_only: restrict product lookups to open versions instead of all versions.
    fallback_keys: the surrogate keys to use when a lookup fails.
    zero_missing_amounts: replace null amounts with 0.00.
    strict: fail the entire load if a lookup without a fallback fails.
    """

    key: Sequence[str] = FACT_KEY
    open_versions_only: bool = True
    fallback_keys: Mapping[str, int] = field(default_factory=dict)
    zero_missing_amounts: bool = False
    strict: bool = False


# Failed geo and time lookups fall back to the dimension's first member.
FIRST_MEMBER_FALLBACK = FactRules(
    open_versions_only=False, fallback_keys={"geo_id": FIRST_KEY, "time_id": FIRST_KEY}
)
# Load every order: failed lookups use the unknown member, and order ids cannot collide across feeds.
LOSSLESS = FactRules(
    key=("source_entity", *FACT_KEY),
    fallback_keys=dict.fromkeys(DIMENSION_KEYS, UNKNOWN_KEY),
    zero_missing_amounts=True,
)


def with_dimension_keys(
    warehouse: Warehouse,
    sales: DataFrame,
    open_versions_only: bool = True,
    lines: DataFrame | None = None,
    dimensions: Iterable[str] = tuple(NATURAL_KEYS),
) -> DataFrame:
    """Add surrogate keys for ``dimensions``, null where unmatched, without dropping or duplicating rows.

    If ``sales`` was derived from ``lines``, hot keys are detected on ``lines`` to avoid computing ``sales`` twice.
    """

    def read_dimension(name: str) -> DataFrame:
        if name == "product" and open_versions_only:
            return read_open_versions(warehouse)
        return warehouse.read(f"core_{name}").withColumnRenamed(
            "order_date", "order_dt"
        )

    lookups = [
        build_surrogate_key_lookup(
            read_dimension(name), NATURAL_KEYS[name], f"{name}_id"
        )
        for name in dimensions
    ]
    return join_lookups(sales, lookups, origin=lines)


def load_core_facts(
    run: Run,
    orders: DataFrame,
    rules: FactRules = FactRules(),
    earliest: date = date.min,
    lines: DataFrame | None = None,
) -> int:
    """Insert new orders into the core fact table and return the number inserted.

    ``orders`` has one conformed row per feed and order, including ``country`` and ``city`` for the geo lookup.
    No order may be dated before ``earliest``, because older quarterly fact partitions are pruned. Failed
    lookup counts per dimension are written to the run log. See ``with_dimension_keys`` for ``lines``.
    """
    fact_table = run.table("core_fact")
    if UNKNOWN_KEY in rules.fallback_keys.values():
        add_unknown_members(run)
    with run.step("load_core_fact") as step:
        target_columns = {*fact_table.columns, *run.table("rejected_core_fact").columns}
        orders = orders.selectExpr(
            "order_src_id AS order_id",
            *(name for name in orders.columns if name in target_columns),
        )
        if rules.zero_missing_amounts:
            orders = orders.fillna(0, list(AMOUNT_COLUMNS))
        keyed_orders = _resolve_surrogate_keys(
            run.warehouse, orders, rules, orders if lines is None else lines
        )
        existing_keys = fact_table.read_dated(earliest).selectExpr(*rules.key)
        all_keys = orders.select(*rules.key).union(existing_keys)
        # Skip the Bloom filter for orders derived from lines, as each extra scan would recompute them.
        duplicate_filter = (
            KeyBloomFilter.of_repeated(step.scratch, all_keys, rules.key)
            if lines is None
            else KeyBloomFilter()
        )
        validate_orders = partial(
            _validate_new_orders,
            held=duplicate_filter.passing(existing_keys),
            rules=rules,
        )
        staged = step.scratch.stage(
            duplicate_filter.route(
                keyed_orders.withColumn("reason", _missing_value_reason(rules)),
                validate_orders,
            ),
            compact=True,
            rejected=F.count("reason"),
            **{
                f"missing_{key}": expr(f"count_if({key} IS NULL)")
                for key in DIMENSION_KEYS
            },
        )
        step.details.update(
            {
                name: count
                for name, count in staged.figures.items()
                if name != "row_count"
            }
        )
        if rules.strict:
            _raise_on_failed_lookups(step.details, rules)
        if step.details["rejected"]:
            run.quarantine(
                "core_fact",
                _restore_natural_keys(
                    run.warehouse, staged.rows.filter("reason IS NOT NULL")
                ),
            )
        valid_orders = staged.rows.filter("reason IS NULL").withColumn(
            "insert_dt", run.stamp
        )
        is_incremental = earliest > LOW_DATE
        step.rows = fact_table.append(
            valid_orders.fillna(dict(rules.fallback_keys)), clustered=is_incremental
        )["inserted"]
    return step.rows


def _resolve_surrogate_keys(
    warehouse: Warehouse, orders: DataFrame, rules: FactRules, lines: DataFrame
) -> DataFrame:
    """Add all six surrogate keys, nulling out resolved text natural keys to reduce later shuffle size."""
    add_keys = partial(
        with_dimension_keys,
        warehouse,
        open_versions_only=rules.open_versions_only,
        lines=lines,
    )
    null_if_resolved = {
        column: expr(f"IF({name}_id IS NULL, {column}, NULL)")
        for name in _TEXT_KEYED_DIMENSIONS
        for column in NATURAL_KEYS[name]
    }
    partially_keyed = add_keys(orders, dimensions=_TEXT_KEYED_DIMENSIONS).withColumns(
        null_if_resolved
    )
    return add_keys(
        partially_keyed,
        dimensions=[
            name for name in NATURAL_KEYS if name not in _TEXT_KEYED_DIMENSIONS
        ],
    )


def _restore_natural_keys(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Restore the natural key values that ``_resolve_surrogate_keys`` set to null."""
    for name in _TEXT_KEYED_DIMENSIONS:
        surrogate_key, natural_key = f"{name}_id", NATURAL_KEYS[name]
        members = (
            warehouse.read(f"core_{name}")
            .groupBy(surrogate_key)
            .agg(F.max(struct(*natural_key)).alias("_member"))
        )
        restored_columns = {
            column: coalesce(column, f"_member.{column}") for column in natural_key
        }
        orders = (
            join_lookup(orders, members, [surrogate_key])
            .withColumns(restored_columns)
            .drop("_member")
        )
    return orders


def _validate_new_orders(
    orders: DataFrame, held: DataFrame, rules: FactRules
) -> DataFrame:
    """Drop orders whose key already exists in ``held`` and set the quarantine ``reason``, if any, on the rest."""
    # Spark would push an anti join below the lookups. This left join shares a shuffle with cross-feed deduplication.
    new_orders = orders.join(
        held.distinct().withColumn("_held", lit(True)), list(rules.key), "left"
    ).filter("_held IS NULL")
    return new_orders.drop("_held").withColumn("reason", _quarantine_reason(rules))


def _missing_value_reason(rules: FactRules) -> Column:
    return first_null_reason(
        [
            *(key for key in DIMENSION_KEYS if key not in rules.fallback_keys),
            *AMOUNT_COLUMNS,
        ]
    )


def _quarantine_reason(rules: FactRules) -> Column:
    missing_reason = _missing_value_reason(rules)
    if "source_entity" in rules.key:
        return missing_reason
    # Keys are unique within a feed. If both feeds have a complete row for a key, prefer the local feed.
    dedupe_window = Window.partitionBy(*rules.key).orderBy(
        missing_reason.isNotNull(), desc("source_entity")
    )
    return coalesce(
        missing_reason,
        when(
            row_number().over(dedupe_window) > 1,
            "order id and date taken by another feed",
        ),
    )


def _raise_on_failed_lookups(counts: Mapping[str, int], rules: FactRules) -> None:
    failure_counts = {
        key: counts[f"missing_{key}"]
        for key in DIMENSION_KEYS
        if key not in rules.fallback_keys
    }
    if any(failure_counts.values()):
        summary = ", ".join(
            f"{count} without {key}" for key, count in failure_counts.items() if count
        )
        raise LoadError(
            f"orders are not in the dimensions: {summary}", max(failure_counts.values())
        )
