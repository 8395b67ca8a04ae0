"""Deduplication and top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from layered_mart.operators.sieve import KeyBloomFilter
from layered_mart.storage.scratch import ScratchSpace


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so even a heavily
    skewed group shuffles only ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordering by the ``recency`` columns descending with nulls last.

    Tied rows must be exact duplicates, otherwise the result is nondeterministic.
    """
    return top_n_per_group(
        rows, key, [desc(column) for column in recency], 1, "_position"
    ).drop("_position")


def latest_of_stored(
    scratch: ScratchSpace, rows: DataFrame, key: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Apply ``latest_per_key`` to rows that are cheap to rescan. A Bloom filter lets unique keys skip the shuffle."""
    return KeyBloomFilter.of_repeated(scratch, rows, key).route(
        rows, lambda candidates: latest_per_key(candidates, key, recency)
    )
