"""Gap-free surrogate keys.

Stored tables assign unique keys to new rows at no extra cost, but with gaps and in no particular order.
Use this module when keys must be consecutive and deterministic across runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from layered_mart.storage.scratch import materialize

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_PARTITION_ID_EXPR = "CAST(shiftright(_position, 33) AS INT)"
_PARTITION_OFFSET_EXPR = f"(_position & {2**33 - 1})"


def assign_sequential_keys(
    df: DataFrame, order_by: Sequence[str], key_col: str, first: int
) -> DataFrame:
    """Assign keys ``first``, ``first + 1``, ... by ascending ``order_by``, which must uniquely identify each row.

    Rows are range-partitioned and sorted, and each partition's keys are offset by the row count of the
    preceding partitions; only one count per partition is collected. Spark resamples range boundaries
    in every job, so the sorted rows are materialized once and both counts and keys come from that copy.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged = materialize(
        sorted_df.withColumn("_position", monotonically_increasing_id()),
        last_slice=expr(f"max({_PARTITION_ID_EXPR})"),
    )
    max_partition_id = staged.figures["last_slice"] or 0
    row_counts = (
        dict(staged.rows.groupBy(expr(_PARTITION_ID_EXPR)).count().collect())
        if max_partition_id
        else {}
    )
    start_keys = accumulate(
        (row_counts.get(partition_id, 0) for partition_id in range(max_partition_id)),
        initial=first,
    )
    start_key_sql = (
        f"array({', '.join(f'{value}L' for value in start_keys)})[{_PARTITION_ID_EXPR}]"
    )
    return staged.rows.selectExpr(
        f"{start_key_sql} + {_PARTITION_OFFSET_EXPR} AS {key_col}", *df.columns
    )
