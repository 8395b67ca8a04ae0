"""Checks for constraints that Parquet does not enforce: uniqueness, not-null, range and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
)

from layered_mart.functions.values import rating_in_range, row_count
from layered_mart.schemas import (
    FACT_KEY,
    LAYOUTS,
    NULLABLE_COLUMNS,
    SUPPLIER_NATURAL_KEY,
    TEXT_LIMITS,
    UNKNOWN_KEY,
)
from layered_mart.sources.feeds import union_all

# The natural keys of the dimensions. Each table's surrogate key (its first column) is also unique.
UNIQUE_KEYS: dict[str, Sequence[Sequence[str]]] = {
    "core_geo": [("country", "city")],
    "core_supplier": [SUPPLIER_NATURAL_KEY, ("supplier_src_id",)],
    "core_buyer": [("buyer_src_id",)],
    "core_branch": [("branch_src_id",)],
    "core_time": [("order_date",)],
    "mart_time": [("order_date",)],
}


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate values of ``key``, with their row counts in ``copies``."""
    return df.groupBy(*key).agg(row_count().alias("copies")).filter("copies > 1")


def find_orphan_keys(
    tables: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``<dimension>_id`` foreign keys with no matching dimension row, and their row counts.

    All references are counted in one pass per table and checked with a single join.
    """
    keys = [f"{name}_id" for name in dimensions]

    def count_references(table_name: str, df: DataFrame) -> DataFrame:
        stack_args = [
            f"{index}, {key}" for index, key in enumerate(keys) if key in df.columns[1:]
        ]
        stacked = df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (key_no, missing_id)"
        )
        counts = stacked.groupBy("key_no", "missing_id").agg(
            row_count().alias("row_count")
        )
        return counts.withColumn("table_name", lit(table_name))

    dimension_keys = union_all(
        df.selectExpr(f"{index} AS key_no", f"{keys[index]} AS missing_id")
        for index, df in enumerate(dimensions.values())
    )
    referenced_keys = union_all(
        count_references(name, df) for name, df in tables.items()
    ).filter("missing_id IS NOT NULL")
    return referenced_keys.join(
        dimension_keys, ["key_no", "missing_id"], "left_anti"
    ).select(
        "table_name",
        lit(keys)[col("key_no")].alias("column_name"),
        "missing_id",
        "row_count",
    )


def build_constraint_report(
    tables: Mapping[str, DataFrame], fact_key: Sequence[str] = FACT_KEY
) -> DataFrame:
    """Return the number of violating rows per core or mart table and rule, including zero counts.

    The rules are 'unique', 'required', 'length' and 'range'. Unknown members are exempt.
    """
    reports = []
    unique_keys = {**UNIQUE_KEYS, "core_fact": [fact_key], "mart_fact": [fact_key]}
    for name, df in tables.items():
        columns = list(LAYOUTS[name].columns)
        df = df.filter(~col(columns[0]).eqNullSafe(UNKNOWN_KEY))
        keys = [columns[:1], *unique_keys.get(name, [])]
        findings = [
            _count_value_violations(df, columns),
            *(_count_unique_violations(df, key) for key in keys),
        ]
        reports.append(union_all(findings).select(lit(name).alias("table_name"), "*"))
    return union_all(reports)


def _build_violation_columns(
    rule: str, columns: Sequence[str], violation_count: Column
) -> list[Column]:
    column_names = lit(",".join(columns))
    return [
        lit(rule).alias("rule_name"),
        column_names.alias("column_names"),
        violation_count.alias("broken_rows"),
    ]


def _count_value_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    rules = [
        *(
            ("required", name, col(name).isNull())
            for name in columns
            if name not in NULLABLE_COLUMNS
        ),
        *(
            ("length", name, char_length(name) > TEXT_LIMITS[name])
            for name in columns
            if name in TEXT_LIMITS
        ),
        *(
            ("range", name, ~rating_in_range())
            for name in columns
            if name == "supplier_rating"
        ),
    ]
    findings = array(
        *(
            struct(*_build_violation_columns(rule, [name], count_if(is_invalid)))
            for rule, name, is_invalid in rules
        )
    )
    return df.agg(findings.alias("findings")).select(inline("findings"))


def _count_unique_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return find_duplicate_keys(df, key).agg(
        *_build_violation_columns("unique", key, coalesce(F.sum("copies"), lit(0)))
    )
