"""Exact token counting without a shuffle, using a two-tier cache of token counts per pre-token.

The first tier is a compact broadcast hash table of the corpus's most frequent pre-tokens.
Misses fall back to the worker-local cache, and then to the tokenizer.
Caching affects only performance, never the resulting counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from layered_mart.llm.columns import (
    ship_package,
    make_text_udf,
    sanitized_text,
    with_struct_fields,
)
from layered_mart.llm.pretokens import MAX_KEYED_BYTES, PretokenTable, pack_keys
from layered_mart.llm.tokenizer import ID_TYPE, Vocabulary, encoder_for
from layered_mart.llm.words import (
    StringBuffer,
    sizes_to_offsets,
    slices,
    to_struct_array,
)
from layered_mart.storage.scratch import ScratchSpace

TOKEN_LIMIT = 512
# At 44 bytes per entry, this keeps the broadcast under 3 MB.
TABLE_SIZE = 1 << 16
_SUMMARIES_PER_TASK = 64
_SUMMARY_SCHEMA = "pretoken binary, occurrences bigint"


@dataclass(frozen=True)
class TokenCountTable:
    """Lookup table of token counts for frequent pre-tokens, specific to one vocabulary."""

    vocabulary: Vocabulary
    pretokens: PretokenTable
    lengths: np.ndarray


def build_token_count_table(
    docs: DataFrame, vocabulary: Vocabulary, size: int = TABLE_SIZE
) -> TokenCountTable:
    """Build a table of up to ``size`` frequent pre-tokens in a single pass. It can be reused for other corpora.

    Each task keeps a bounded summary of its most frequent pre-tokens. The summaries are tree-reduced
    through staged files, a few dozen per task, and only the final one is collected to the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(sanitized_text().alias("text"))
    count_udf = make_text_udf(
        spark,
        lambda pretokens: pa.array(_count_tokens_per_pretoken(vocabulary, pretokens)),
        "bigint",
    )
    with ScratchSpace(spark) as scratch:
        summaries = scratch.stage(
            texts.mapInArrow(
                lambda batches: _merge_top_counts(
                    size, _count_pretokens(vocabulary, batches)
                ),
                _SUMMARY_SCHEMA,
            )
        )
        n_tasks = None
        while n_tasks != 1:
            n_tasks = max(math.ceil(summaries.count / (size * _SUMMARIES_PER_TASK)), 1)
            summaries = scratch.stage(
                summaries.rows.coalesce(n_tasks).mapInArrow(
                    partial(_merge_top_counts, size), _SUMMARY_SCHEMA
                )
            )
        top_pretokens = summaries.rows.select(
            "pretoken", count_udf("pretoken").alias("length")
        ).toArrow()
    table = PretokenTable(len(top_pretokens))
    table.add(
        pack_keys(
            StringBuffer.of(top_pretokens["pretoken"].combine_chunks()),
            np.arange(len(top_pretokens)),
        )
    )
    return TokenCountTable(
        vocabulary, table, top_pretokens["length"].to_numpy().astype(np.int32)
    )


def count_tokens(
    docs: DataFrame, table: TokenCountTable, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each untruncated text.

    No special tokens are added, and special-token strings within a text follow the tokenizer's
    default handling. Null or empty texts have zero bytes and zero tokens.
    """
    spark = docs.sparkSession
    broadcast_table = spark.sparkContext.broadcast(table)
    count_udf = make_text_udf(
        spark,
        partial(_count_batch_tokens, broadcast_table),
        "n_bytes bigint, n_tokens bigint",
    )
    return with_struct_fields(docs, count_udf(sanitized_text())).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def _count_batch_tokens(
    shared: Broadcast[TokenCountTable], texts: pa.Array
) -> pa.Array:
    table = shared.value
    pretokens, text_offsets = encoder_for(table.vocabulary).split(texts)
    distinct_pretokens = StringBuffer.of(pretokens.dictionary)
    cacheable = np.flatnonzero(np.diff(distinct_pretokens.offsets) <= MAX_KEYED_BYTES)
    entries = table.pretokens.find(pack_keys(distinct_pretokens, cacheable))
    lengths = np.full(len(pretokens.dictionary), -1)
    lengths[cacheable[entries >= 0]] = table.lengths[entries[entries >= 0]]
    misses = np.flatnonzero(lengths < 0)
    lengths[misses] = _count_tokens_per_pretoken(
        table.vocabulary, pretokens.dictionary.take(misses)
    )
    token_offsets = sizes_to_offsets(lengths[pretokens.indices.to_numpy()])
    return to_struct_array(
        n_bytes=pc.binary_length(texts).cast(pa.int64()),
        n_tokens=np.diff(token_offsets[text_offsets]),
    )


def _count_tokens_per_pretoken(
    vocabulary: Vocabulary, distinct_pretokens: pa.Array
) -> np.ndarray:
    ids = encoder_for(vocabulary).ids_of(distinct_pretokens.cast(pa.large_binary()))
    return pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize


def _count_pretokens(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(batch["text"]):
            pretokens, _ = encoder_for(vocabulary).split(batch["text"][row_slice])
            counts = _build_summary_batch(
                pretokens.dictionary, np.bincount(pretokens.indices.to_numpy())
            )
            yield counts.filter(
                pc.less_equal(pc.binary_length(pretokens.dictionary), MAX_KEYED_BYTES)
            )


def _merge_top_counts(
    size: int, tallies: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum counts per pre-token, pruning to the top ``size`` whenever the buffer grows to several times that size."""

    def merge_and_prune(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(batches)
        encoded = combined["pretoken"].dictionary_encode()
        occurrences = np.bincount(
            encoded.indices.to_numpy(), combined["occurrences"].to_numpy()
        )
        top_indices = np.argsort(-occurrences)[:size]
        return _build_summary_batch(
            encoded.dictionary.take(top_indices), occurrences[top_indices]
        )

    buffer = []
    for batch in tallies:
        buffer.append(batch)
        if sum(map(len, buffer)) > 6 * size:
            buffer = [merge_and_prune(buffer)]
    if buffer:
        yield merge_and_prune(buffer)


def _build_summary_batch(
    pretokens: pa.Array, occurrences: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "pretoken": pretokens.cast(pa.binary()),
            "occurrences": occurrences.astype(np.int64),
        }
    )
