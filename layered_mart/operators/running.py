"""Running sum, min and max over groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    rank,
    spark_partition_id,
    struct,
)

from layered_mart.operators.lookup import join_lookup
from layered_mart.operators.skew import find_hot_keys, has_small_inputs
from layered_mart.storage.scratch import materialize


class RunningAggregate(NamedTuple):
    """An aggregate that can be computed by combining partial results from the partitions of a group."""

    of_rows: Column
    of_pieces: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        F.sum(value),
        F.sum,
        lambda local, prefix: coalesce(local + prefix, local, prefix),
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(F.max(value), F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(F.min(value), F.min, least)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group. They are null for a group's first row.

    ``order_by`` must uniquely identify each row within a group.

    Without hot groups, this uses a single window. Otherwise the rows are evenly range-partitioned,
    the window runs within each partition, and a second window over the partial aggregates propagates
    results across partitions, so no task sorts an entire group.
    """
    if _has_no_hot_groups(df, group_cols):
        window = _preceding_rows_window(group_cols, order_by)
        return df.withColumns(
            {name: agg.of_rows.over(window) for name, agg in aggregates.items()}
        )

    # Spark resamples range boundaries in every job, so materialize once to give both consumers the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_piece", spark_partition_id()
        )
    ).rows
    partition_key = struct(*group_cols, "_piece").alias("_group_piece")
    partial_aggs = partitioned.groupBy(*group_cols, "_piece").agg(
        *(agg.of_rows.alias(name) for name, agg in aggregates.items())
    )
    prefix_window = _preceding_rows_window(group_cols, ["_piece"])
    local_window = _preceding_rows_window(["_group_piece"], order_by)
    prefix_aggs = partial_aggs.select(
        partition_key,
        *(
            agg.of_pieces(name).over(prefix_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    local_aggs = partitioned.select(*df.columns, partition_key).withColumns(
        {name: agg.of_rows.over(local_window) for name, agg in aggregates.items()}
    )
    return local_aggs.join(prefix_aggs, "_group_piece").select(
        *df.columns,
        *(
            agg.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank each group's rows by descending ``value_col``; ties share a rank. Group and value columns must be non-null.

    With hot groups, ranks are derived from a partitioned running sum of the row counts per value.
    """
    if _has_no_hot_groups(df, group_cols):
        return df.withColumn(
            rank_col,
            rank().over(Window.partitionBy(*group_cols).orderBy(desc(value_col))),
        )
    counts = df.groupBy(*group_cols, value_col).count()
    running_counts = with_running_aggregates(
        counts, group_cols, [desc(value_col)], higher=running_sum(col("count"))
    )
    ranks = running_counts.selectExpr(
        *group_cols, value_col, f"CAST(coalesce(higher, 0) + 1 AS INT) AS {rank_col}"
    )
    return join_lookup(df, ranks, [*group_cols, value_col]).select(
        *df.columns, rank_col
    )


def _has_no_hot_groups(df: DataFrame, group_cols: Sequence[str]) -> bool:
    return has_small_inputs(df) or not find_hot_keys(df, [group_cols])


def _preceding_rows_window(
    group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
