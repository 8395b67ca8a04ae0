"""Many-to-one joins that handle skewed join keys.

A lookup table below the session's broadcast threshold is joined directly, and Spark broadcasts
it. For larger tables, the input's join keys are counted first. Each hot key is then salted across
many tasks, and its lookup row is replicated once per salt.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from layered_mart.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    key_hash,
    has_small_inputs,
)

# A hot key's salt count starts at FEWEST_SALTS and grows by a factor of 8 while each salt exceeds ROWS_PER_SALT.
FEWEST_SALTS, ROWS_PER_SALT = 64, 2_000


class Lookup(NamedTuple):
    """A lookup table that is unique on the join key ``on``. The key columns have the same names on both sides."""

    table: DataFrame
    on: Sequence[str]


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key; ``how`` is left, inner, left_semi or left_anti.

    Hot keys are salted by row hash, so include a column that distinguishes rows with the same key.
    """
    return join_lookups(df, [Lookup(lookup_df, on)], how)


def join_lookups(
    df: DataFrame,
    lookups: Sequence[Lookup],
    how: str = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to several lookup tables, detecting hot keys for all of them in one pass.

    Shuffle joins run first, while the rows are still narrow. If ``df`` was selected from ``origin``
    through a shuffle, keys are counted on ``origin`` to avoid running that shuffle twice.
    """
    shuffle_lookups = (
        []
        if has_small_inputs(df)
        else [lookup for lookup in lookups if not fits_broadcast(lookup.table)]
    )
    hot_keys = find_hot_keys(
        df if origin is None else origin, [lookup.on for lookup in shuffle_lookups]
    )
    row_hash_sql = key_hash([name for name, dtype in df.dtypes if "map<" not in dtype])
    for lookup_df, on in [
        *shuffle_lookups,
        *(lookup for lookup in lookups if lookup not in shuffle_lookups),
    ]:
        key_counts = hot_keys.get(tuple(on))
        df = (
            _salted_join(df, lookup_df, on, how, key_counts, row_hash_sql)
            if key_counts
            else df.join(lookup_df, list(on), how)
        )
    return df


def compute_salt_count(row_count: int, partitions: int) -> int:
    """Return a salt count that distributes a key's rows evenly while keeping lookup row replication cheap."""
    num_salts = FEWEST_SALTS
    while num_salts < min(row_count / ROWS_PER_SALT, 8 * partitions):
        num_salts *= 8
    return num_salts


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    key_counts: Mapping[int, int],
    row_hash_sql: str,
) -> DataFrame:
    """Join with hot keys salted by row hash, so a retried task sends each row to the same partition."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes_by_salt_count = defaultdict(list)
    for value_hash, count in key_counts.items():
        hashes_by_salt_count[compute_salt_count(count, partitions)].append(
            f"{value_hash}L"
        )
    # Equal values only produce the same hash if they have the same type on both sides.
    dtypes = dict(df.dtypes)
    hash_sql = key_hash([f"try_cast({name} AS {dtypes[name]})" for name in on])
    cases = (
        f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {num_salts}"
        for num_salts, hashes in hashes_by_salt_count.items()
    )
    num_salts = f"CASE {' '.join(cases)} ELSE 1 END"
    salted = df.withColumn(
        "_salt",
        expr(f"IF({num_salts} = 1, 0, CAST(pmod({row_hash_sql}, {num_salts}) AS INT))"),
    )
    replicated = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def anti_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with no match in ``other_df``. Only ``df`` must be unique on the join key."""
    keys = other_df.selectExpr(*on)
    return df.join(
        keys if has_small_inputs(keys) else keys.distinct(), list(on), "left_anti"
    )


def build_surrogate_key_lookup(
    dimension_df: DataFrame, natural_key: Sequence[str], surrogate_key: str
) -> Lookup:
    """Build a lookup from each natural key to its latest (highest) surrogate key."""
    return Lookup(
        dimension_df.groupBy(*natural_key).agg(
            F.max(surrogate_key).alias(surrogate_key)
        ),
        natural_key,
    )
