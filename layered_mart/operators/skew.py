"""Size estimation for broadcast joins and hot key detection for skew handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

# Session config key and default for the minimum row count of a hot key value.
HOT_KEY_SETTING = "spark.layeredMart.hotKeyRows"
HOT_KEY_ROWS = 20_000
# A hot value must also fill an average shuffle partition or this fraction of all rows, whichever is smaller.
# This caps the number of hot values per key at the greater of the partition count and 1,000.
HOT_KEY_FRACTION = 1 / 1_000
# Expected sample count for a value at the hot key threshold; enough to estimate its frequency within 10%.
_SAMPLES_PER_HOT_KEY = 400
_MIN_SPLIT_MB = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= _get_broadcast_threshold(df)


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether the plan's total input size is within the broadcast threshold, making skew negligible."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimated_bytes(leaves.apply(i)) for i in range(leaves.size())
    ) <= _get_broadcast_threshold(df)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to split across all cores, targeting at least 1 MB per partition."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_mb = _estimated_bytes(df._jdf.queryExecution().optimizedPlan()) >> 20
    return (
        df.repartition(min(num_cores, size_mb))
        if 1 < size_mb < num_cores * _MIN_SPLIT_MB
        else df
    )


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return max(
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold(),
        0,
    )


def key_hash(key: Sequence[str]) -> str:
    """Return a SQL expression that hashes the key columns. An empty key gives every row the same hash."""
    return f"xxhash64({', '.join(key) or 0})"


def find_hot_keys(
    df: DataFrame, keys: Sequence[Sequence[str]], hot_rows: int | None = None
) -> dict[tuple[str, ...], dict[int, int]]:
    """Return the hashes and estimated row counts of each key's hot values.

    Nulls are counted too, because null keys go to the same task. Frequencies are estimated in one pass
    over a random sample to minimize shuffling. The estimates only affect how work is distributed across
    tasks, never query results. ``hot_rows`` overrides the session's threshold.
    """
    if not keys:
        return {}
    hot_rows = hot_rows or int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS))
    )
    sample_fraction = min(_SAMPLES_PER_HOT_KEY / hot_rows, 1.0)
    key_hashes_expr = (
        f"posexplode(array({', '.join(map(key_hash, keys))})) AS (key_no, key_hash)"
    )
    counts = (
        df.sample(sample_fraction, seed=0)
        .selectExpr(key_hashes_expr)
        .groupBy("key_no", "key_hash")
        .count()
    )
    min_hot_fraction = min(
        HOT_KEY_FRACTION,
        1 / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    sample_size = counts.agg(F.sum("count") / len(keys)).scalar()
    is_hot = col("count") >= greatest(
        lit(hot_rows * sample_fraction), sample_size * min_hot_fraction
    )
    hot_keys: dict[tuple[str, ...], dict[int, int]] = {}
    for key_index, value_hash, count in counts.filter(is_hot).collect():
        hot_keys.setdefault(tuple(keys[key_index]), {})[value_hash] = int(
            count / sample_fraction
        )
    return hot_keys


def is_hot_key(
    df: DataFrame, key: Sequence[str], hot_rows: int | None = None
) -> Column:
    """Return a predicate matching the hot keys of ``df``, or a false literal for constant folding if there are none."""
    hot_hashes = find_hot_keys(df, [key], hot_rows).get(tuple(key))
    return expr(
        f"{key_hash(key)} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
        if hot_hashes
        else "false"
    )
