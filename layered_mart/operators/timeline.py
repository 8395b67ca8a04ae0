"""SCD Type 2 versioning and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from layered_mart.operators.lookup import Lookup, join_lookup, join_lookups
from layered_mart.schemas import HIGH_DATE

SHORT_HISTORY_THRESHOLD = 32
_NUM_BLOCK_SIZES = HIGH_DATE.toordinal().bit_length()


def build_scd2_versions(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse consecutive unchanged snapshots into SCD2 versions with contiguous validity ranges.

    ``snapshots`` has one row per key and ``start_dt``, so each window partition is bounded by the number of dates.
    Adds ``version_no``, ``end_dt``, ``is_active`` and ``merged_states``, the number of consecutive
    snapshots collapsed into the version.
    """
    date_window = Window.partitionBy(key).orderBy("start_dt")
    tracked_values = struct(*tracked_columns)
    numbered = snapshots.withColumns(
        {
            "_begins": ~tracked_values.eqNullSafe(
                lag(tracked_values).over(date_window)
            ),
            "_state_no": row_number().over(date_window),
            "_states": count(lit(1)).over(Window.partitionBy(key)),
        }
    )
    next_start = lead("start_dt").over(date_window)
    next_state_no = coalesce(lead("_state_no").over(date_window), col("_states") + 1)
    return numbered.filter("_begins").select(
        *snapshots.columns,
        row_number().over(date_window).alias("version_no"),
        coalesce(date_sub(next_start, 1), lit(HIGH_DATE)).alias("end_dt"),
        when(next_start.isNull(), "Y").otherwise("N").alias("is_active"),
        (next_state_no - col("_state_no")).alias("merged_states"),
    )


def with_valid_version(
    df: DataFrame, versions: DataFrame, key: str, date_column: str, value_expr: Column
) -> DataFrame:
    """Add ``valid``: the maximum ``value_expr`` among the key's versions in effect on ``date_column``, or null.

    Validity ranges include both ``start_dt`` and ``end_dt``; a null ``end_dt`` is open-ended. Ranges may
    overlap or have gaps. A plain range join would compare every row with every version of its key.
    To avoid that, short histories are joined as one small array per key, and long histories are
    equi-joined on date blocks.
    """
    end_dt = coalesce("end_dt", lit(HIGH_DATE)).alias("end_dt")
    versions = versions.select(key, "start_dt", end_dt, value_expr.alias("valid"))
    long_history_keys = (
        versions.groupBy(key)
        .count()
        .filter(col("count") > SHORT_HISTORY_THRESHOLD)
        .select(key)
    )
    has_long_history = not long_history_keys.isEmpty()
    short_histories = (
        join_lookup(versions, long_history_keys, [key], "left_anti")
        if has_long_history
        else versions
    )
    history_arrays = short_histories.groupBy(key).agg(
        collect_list(struct("start_dt", "end_dt", "valid")).alias("_history")
    )
    matching_versions = F.filter(
        "_history",
        lambda version: col(date_column).between(version.start_dt, version.end_dt),
    )
    valid_value = array_max(matching_versions.valid)
    lookups = [Lookup(history_arrays, [key])]
    if has_long_history:
        key_dates = df.select(key, date_column).distinct()
        lookup_dates, long_histories = (
            join_lookup(side, long_history_keys, [key], "left_semi")
            for side in (key_dates, versions)
        )
        lookups.append(
            Lookup(
                _range_join_by_blocks(lookup_dates, long_histories, key, date_column),
                [key, date_column],
            )
        )
        valid_value = coalesce(valid_value, "_valid_by_blocks")
    return join_lookups(df, lookups).select(*df.columns, valid_value.alias("valid"))


def _range_join_by_blocks(
    lookup_dates: DataFrame, versions: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Return the maximum ``valid`` value per key and date, using an equi-join on date blocks.

    Each validity range is split into aligned blocks of 1, 2, 4, ... days, at most two of each size.
    A date falls in exactly one block of each size, so joining on blocks finds all matching versions.
    """
    block_size_expr = f"explode(transform(sequence(0, {_NUM_BLOCK_SIZES - 1}), power -> shiftleft(1, power))) AS size"
    block_ranges = versions.selectExpr("*", block_size_expr).selectExpr(
        key,
        "size",
        "valid",
        f"({_day_ordinal_sql('start_dt')} + size - 1) DIV size AS first",
        f"({_day_ordinal_sql('end_dt')} + 1) DIV size - 1 AS last",
    )
    # Keep only unpaired boundary blocks; aligned pairs are covered by the next block size.
    unpaired_expr = "explode(array_compact(array(IF(first % 2 = 1, first, NULL), IF(last % 2 = 0, last, NULL)))) AS block"
    version_blocks = block_ranges.filter("first <= last").selectExpr(
        key, "size", unpaired_expr, "valid"
    )
    max_per_block = version_blocks.groupBy(key, "size", "block").agg(
        F.max("valid").alias("valid")
    )
    date_blocks = lookup_dates.selectExpr("*", block_size_expr).selectExpr(
        "*", f"{_day_ordinal_sql(date_column)} DIV size AS block"
    )
    matches = date_blocks.join(max_per_block, [key, "size", "block"])
    return matches.groupBy(key, date_column).agg(
        F.max("valid").alias("_valid_by_blocks")
    )


def _day_ordinal_sql(date_column: str) -> str:
    return f"(datediff({date_column}, DATE'0001-01-01') + 1)"
