"""Best-fit packing of documents into training sequences, planned from a histogram of chunk lengths.

Best-fit decreasing treats all chunks of the same length alike, so it can run on counts (Krell et
al., 2021). The histogram and the plan are bounded by the sequence capacity, not by the corpus size.
Each chunk is then assigned a slot based on its rank among the chunks of the same length.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from layered_mart.llm.columns import make_text_udf, sanitized_text
from layered_mart.llm.tokenizer import ID_TYPE, Vocabulary, encoder_for
from layered_mart.llm.words import StringBuffer, sizes_to_offsets, concat_ranges
from layered_mart.storage.scratch import materialize

CAPACITY = 4096
# Chunks of the same length are ranked in salted groups, sized so that each shuffle partition gets several.
_GROUPS_PER_PARTITION = 4


class SlotRange(NamedTuple):
    """Slots for the chunks of one length with ranks from ``first_rank`` to ``end_rank`` (exclusive).

    Consecutive sequences each hold ``per_sequence`` chunks, laid out contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only texts longer than ``capacity`` into chunks of that size.

    Returns only ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text is encoded as just ``end_id``.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = StringBuffer.of(encoder_for(vocabulary).encode(texts, end_id))
        chunk_bytes = capacity * ID_TYPE.itemsize
        counts = -(-np.diff(ids.offsets) // chunk_bytes)
        chunk_starts = np.repeat(
            ids.offsets[:-1], counts
        ) + chunk_bytes * concat_ranges(np.zeros_like(counts), counts)
        chunks = (
            StringBuffer(ids.data, np.append(chunk_starts, len(ids.data)))
            .to_arrow()
            .cast(pa.binary())
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts).astype(np.int32), chunks
        )

    chunks = make_text_udf(docs.sparkSession, encode, "array<binary>")(sanitized_text())
    return docs.select("doc_id", posexplode(chunks).alias("piece", "ids")).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS length",
        "ids",
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Any other length, including null, raises ``ValueError``. Chunks of equal length are ordered by
    row hash, so the result is deterministic; duplicate rows each get their own slot.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    hashed_df = chunks.select(
        col("length").cast("bigint"),
        xxhash64("*").alias("lot"),
        struct("*").alias("row"),
    )
    staged = materialize(
        hashed_df,
        misfits=expr(
            f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity})"
        ),
    )
    if staged.figures["misfits"]:
        raise ValueError(
            f"{staged.figures['misfits']} pieces do not have a length from 1 to {capacity}"
        )
    histogram = dict(staged.rows.groupBy("length").count().collect())
    slots = _broadcast_table(spark, SlotRange._fields, plan_slots(histogram, capacity))
    packed_df = (
        _with_rank(staged.rows, histogram)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return packed_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids`` and the ``doc_ids`` and ``lengths`` of its chunks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids_expr = (
        "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids"
    )
    sequences = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on a histogram of chunk lengths.

    Open sequences are stored as runs of (free space, first sequence, sequence count). The fullest sequence
    that fits a chunk remains the best fit until it has no room for another, so a whole run is filled in one
    step. Each length splits or starts at most two runs, so there are at most ``2 * capacity`` runs.
    """
    plan, open_runs, next_sequence = [], [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            best_idx = bisect_left(open_runs, (length,))
            is_new = best_idx == len(open_runs)
            free_space, run_start, run_size = (
                (capacity, next_sequence, count) if is_new else open_runs.pop(best_idx)
            )
            per_sequence = min(free_space // length, count - rank)
            n_used = min(run_size, (count - rank) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    run_start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            if is_new:
                next_sequence += n_used
            elif n_used < run_size:
                insort(open_runs, (free_space, run_start + n_used, run_size - n_used))
            if free_space > per_sequence * length:
                insort(
                    open_runs, (free_space - per_sequence * length, run_start, n_used)
                )
    return plan


def _with_rank(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a 0-based rank within each length, using salting so that a skewed length is not ranked by a single task.

    Each length is split into groups in proportion to its row count. Groups are ranked independently, then offset
    by the sizes of the preceding groups. The total is at most one group per length plus a few per partition.
    """
    spark = df.sparkSession
    rows_per_group = (
        sum(histogram.values())
        / int(spark.conf.get("spark.sql.shuffle.partitions"))
        / _GROUPS_PER_PARTITION
    )
    group_counts = [
        (length, math.ceil(count / rows_per_group))
        for length, count in histogram.items()
    ]
    df = df.join(_broadcast_table(spark, ("length", "groups"), group_counts), "length")
    df = df.withColumn("group", pmod("lot", "groups"))
    rows_before = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    group_offsets = (
        df.groupBy("length", "group")
        .count()
        .select("length", "group", rows_before.alias("rows_before"))
    )
    numbered_df = df.withColumn(
        "number",
        row_number().over(Window.partitionBy("length", "group").orderBy("lot")),
    )
    return numbered_df.join(broadcast(group_offsets), ["length", "group"]).selectExpr(
        "length", "rows_before + number - 1 AS rank", "row"
    )


def _broadcast_table(
    spark: SparkSession, column_names: tuple[str, ...], rows: list[tuple[int, ...]]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return broadcast(spark.createDataFrame(pa.table(dict(zip(column_names, columns)))))
