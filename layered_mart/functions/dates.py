"""Date helpers and calendar expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    dayofmonth,
    month,
    quarter,
    trunc,
    weekofyear,
    year,
)

from layered_mart.functions.values import literal


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)


def subtract_days(day: date, days: int) -> date:
    return day - timedelta(min(days, (day - date.min).days))


def quarter_start(day: date) -> date:
    return date(day.year, day.month - (day.month - 1) % 3, 1)


def trunc_to_quarter(date_col: Column | str = "order_dt") -> Column:
    """Truncate a date to the first day of its calendar quarter."""
    return trunc(date_col, "quarter")


def collect_quarters(date_col: Column | str = "order_dt") -> Column:
    """Aggregate dates into an array of distinct quarter start dates. Its size is bounded by the calendar."""
    return collect_set(trunc_to_quarter(date_col)).cast("array<string>")


def get_quarter_partitions(sales: DataFrame) -> list[str]:
    """Return the quarter partitions that the sales belong to."""
    return sales.agg(collect_quarters()).first()[0]


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def calendar_parts(date_col: str) -> dict[str, Column]:
    """Return the time dimension attributes, using the calendar year and the ISO 8601 week."""
    return {
        "cal_year": year(date_col),
        "cal_quarter": quarter(date_col),
        "cal_month": month(date_col),
        "iso_week": weekofyear(date_col),
        "cal_day": dayofmonth(date_col),
    }


def build_quarter_range(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per quarter that overlaps ``start_date`` through ``end_date``; ``to_dt`` is exclusive."""
    range_start = quarter_start(start_date)
    num_quarters = (
        (end_date.year - range_start.year) * 12 + end_date.month - range_start.month
    ) // 3 + 1
    from_dt = add_months(literal(range_start), (col("id") * 3).cast("int"))
    return spark.range(num_quarters, numPartitions=1).select(
        from_dt.alias("from_dt"), add_months(from_dt, 3).alias("to_dt")
    )
