"""Column expressions for the warehouse's value-level rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    try_divide,
    when,
)

from layered_mart.schemas import HIGH_DATE, HIGHEST_RATING, LOWEST_RATING, MONEY_TOTAL


def sql_literal(value: str | int | date | datetime | None) -> str:
    """Format a Python value as a Spark SQL literal, for the wide projections generated from a table layout."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, date):
        return f"{'TIMESTAMP_NTZ' if isinstance(value, datetime) else 'DATE'}'{value}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def literal(value: str | int | date | datetime | None) -> Column:
    """Return a literal column. Unlike ``F.lit``, it is time zone independent and supports years before 1000."""
    return expr(sql_literal(value))


def all_not_null(columns: Iterable[str]) -> Column:
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def first_null_reason(columns: Iterable[str]) -> Column:
    """Return a quarantine reason naming the first null column, or null if there is none."""
    cases = " ".join(
        f"WHEN {column} IS NULL THEN 'missing {column}'" for column in columns
    )
    return expr(f"CASE {cases} END")


def any_column_differs(columns: Iterable[str], prefix: str) -> Column:
    """Check whether any column differs from its prefixed counterpart, using null-safe comparison."""
    return expr(
        " OR ".join(f"{column} IS DISTINCT FROM {prefix}{column}" for column in columns)
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def row_count() -> Column:
    return count(lit(1))


def total(amount_col: Column | str) -> Column:
    """Return the exact sum of an amount column, or 0.00 if it has no non-null values."""
    return coalesce(F.sum(amount_col), lit(0)).cast(MONEY_TOTAL)


def sum_amounts(*amount_cols: str) -> list[Column]:
    """Return the ``total`` of each amount column, aliased to the column's name."""
    return [total(name).alias(name) for name in amount_cols]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if the denominator is zero."""
    operands = [
        (col(value) if isinstance(value, str) else value).cast("double")
        for value in (numerator, denominator)
    ]
    return try_divide(*operands)


def is_current_version() -> Column:
    """Check whether a product version is current, based on its end date rather than the ``is_active`` flag."""
    return col("end_dt").eqNullSafe(lit(HIGH_DATE))


def rating_in_range() -> Column:
    return expr(f"supplier_rating BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING}")


def supplier_label() -> Column:
    """Build the 'name-country' label. It is ambiguous, so suppliers are joined on the two columns instead."""
    return concat("supplier_name", lit("-"), "supplier_country")
