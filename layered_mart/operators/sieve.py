"""Bloom filter pre-filtering, to avoid shuffling full rows when only some keys need it.

Most rows in a load have a new, unique key. Duplicate or existing keys are therefore found first,
using only the key columns, and added to a Bloom filter that stays small enough to broadcast
regardless of the key count. It has no false negatives. False positives increase as it fills up,
and are resolved by the exact join or window downstream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from layered_mart.operators.skew import key_hash, has_small_inputs
from layered_mart.storage.scratch import ScratchSpace

# Maximum number of 64-bit words in the filter, stored one per row. Each key sets three bits in one word.
WORDS = 1 << 20


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter that tests whether a row's key may be in a key set. If ``words`` is None, every row passes.

    Input rows are scanned more than once, so they should be read directly from files.
    """

    words: DataFrame | None = None
    match: str = "true"

    @classmethod
    def of_keys(
        cls, scratch: ScratchSpace, rows: DataFrame, keys: DataFrame
    ) -> KeyBloomFilter:
        """Build a filter for ``keys``, including nulls. Returns a pass-through filter if ``rows`` is cheap to shuffle."""
        if has_small_inputs(rows):
            return cls()
        # Equal values only produce the same hash if they have the same type on both sides.
        hash_sql = key_hash(
            [f"try_cast({name} AS {dtype})" for name, dtype in keys.dtypes]
        )
        word_index_sql = f"pmod({hash_sql}, {WORDS})"
        mask_sql = " | ".join(
            f"shiftleft(1L, CAST(shiftright({hash_sql}, {shift}) & 63 AS INT))"
            for shift in (40, 48, 56)
        )
        words = keys.groupBy(expr(word_index_sql).alias("_word")).agg(
            expr(f"bit_or({mask_sql}) AS _bits")
        )
        return cls(
            broadcast(scratch.stage(words).rows),
            f"_word = {word_index_sql} AND (({mask_sql}) & ~_bits) = 0",
        )

    @classmethod
    def of_repeated(
        cls, scratch: ScratchSpace, rows: DataFrame, key: Sequence[str]
    ) -> KeyBloomFilter:
        """Build a filter for the duplicate keys in ``rows``."""
        return cls.of_keys(
            scratch, rows, rows.groupBy(*key).count().filter("count > 1").select(*key)
        )

    @classmethod
    def of_shared(
        cls, scratch: ScratchSpace, rows: DataFrame, held: DataFrame, key: Sequence[str]
    ) -> KeyBloomFilter:
        """Build a filter for the keys present in both ``rows`` and ``held``. Either may contain duplicate keys."""
        if has_small_inputs(held):
            return cls.of_keys(scratch, rows, held.select(*key))
        tagged_keys = rows.selectExpr(*key, "1 AS _side").union(
            held.selectExpr(*key, "2 AS _side")
        )
        side_masks = tagged_keys.groupBy(*key).agg(bit_or("_side").alias("_sides"))
        return cls.of_keys(scratch, rows, side_masks.filter("_sides = 3").select(*key))

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, including false positives. Rows with equal keys pass or fail together."""
        return (
            rows
            if self.words is None
            else rows.join(self.words, expr(self.match), "left_semi")
        )

    def passing_or(self, rows: DataFrame, condition: Column) -> DataFrame:
        """Return the rows that pass the filter or satisfy ``condition``, in a single scan and without duplicating any."""
        if self.words is None:
            return rows
        joined = rows.join(self.words, expr(self.match), "left")
        return joined.filter(col("_word").isNotNull() | condition).drop(
            "_word", "_bits"
        )

    def others(self, rows: DataFrame) -> DataFrame | None:
        """Return the rows whose key is definitely not in the key set, or None for a pass-through filter."""
        return (
            None
            if self.words is None
            else rows.join(self.words, expr(self.match), "left_anti")
        )

    def route(
        self, rows: DataFrame, step: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute ``step(rows)``, with rejected rows bypassing ``step``. It must be a no-op for keys outside the set."""
        if self.words is None:
            return step(rows)
        return self.others(rows).unionByName(step(self.passing(rows)))
