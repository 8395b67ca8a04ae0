"""Benchmark decontamination of training documents, using one FM-index per corpus shard.

Each task indexes a few megabytes of its documents at a time and searches the index for every
benchmark phrase, so the corpus is not shuffled and every match is exact. The benchmark is
broadcast in blocks of bounded size; each additional block costs one more pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    flatten,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from layered_mart.llm.columns import (
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from layered_mart.llm.fm_index import FmIndex
from layered_mart.llm.words import (
    WORD_SPANS_TYPE,
    StringBuffer,
    Words,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
    span_word_count_sql,
)
from layered_mart.operators.running import running_sum, with_running_aggregates
from layered_mart.storage.scratch import ScratchSpace, materialize

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_DOC_KEY_EXPR = "struct(doc_id, xxhash64(text) AS text_hash)"
_Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OverlapRules:
    """Contamination thresholds. ``shard_bytes`` and ``block_bytes`` only bound memory and do not affect results."""

    window: int = 13
    min_hit_percent: int = 5
    shard_bytes: int = 4 << 20
    block_bytes: int = 16 << 20


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Annotate each document with its overlap with the ``benchmark`` items (``item_id``, ``text``).

    Text is split into words on non-alphanumeric ASCII characters, and A to Z are lowercased.
    An item's phrases are its n-grams of ``rules.window`` words; a shorter item is a single phrase, and
    an item without words has none. Adds ``n_words``, ``spans`` (the merged word ranges covered by
    any phrase match), ``n_hit`` (the number of words in those spans), ``item_ids`` (sorted as
    strings) and ``contaminated``. Item ids are deduplicated; an item with a null id counts toward
    the matched words but is omitted from ``item_ids``.
    """
    *prior_udfs, last_udf = _build_search_udfs(benchmark, rules)
    prior_col = unique_column_name(docs, "carried")
    spans = _empty_spans()
    item_ids = lit([]).cast("array<string>")
    if prior_udfs:
        prior_matches = _find_matches(docs, prior_udfs).select(
            struct("*").alias(prior_col)
        )
        docs = docs.join(
            prior_matches, expr(f"{_DOC_KEY_EXPR} = {prior_col}.identity"), "left"
        )
        spans = col(f"{prior_col}.spans")
        item_ids = coalesce(f"{prior_col}.item_ids", item_ids)
    return (
        with_struct_fields(docs, last_udf("text", spans))
        .withColumn(
            "item_ids", sort_array(array_compact(array_union("item_ids", item_ids)))
        )
        .withColumn("n_hit", expr(span_word_count_sql("spans")))
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {rules.min_hit_percent} * n_words"),
        )
        .drop(prior_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop the rows that ``find_overlap`` flags as contaminated, leaving the input columns unchanged."""
    overlap_df = find_overlap(
        docs.select(struct("*").alias("row"), "doc_id", "text"), benchmark, rules
    )
    return overlap_df.filter("NOT contaminated").select("row.*")


def remove_overlap_spans(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Run ``find_overlap`` and remove the matched ``spans`` from ``text``. The metrics describe the original text."""
    overlap_df = find_overlap(docs, benchmark, rules)
    remove_udf = make_text_udf(docs.sparkSession, _remove_spans, "string")
    return overlap_df.withColumn(
        "text", when(col("text").isNotNull(), remove_udf("text", "spans"))
    )


class _Phrases(NamedTuple):
    """Benchmark phrases. Phrase ``p`` is ``words[starts[p]:starts[p] + sizes[p]]``, from ``item_ids[items[p]]``."""

    words: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, window: int) -> _Phrases:
        words = _words(block["text"].combine_chunks())
        sizes = np.minimum(words.counts, window)
        phrase_counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        items = np.repeat(np.arange(len(phrase_counts), dtype=np.int32), phrase_counts)
        starts = concat_ranges(words.first[:-1], phrase_counts).astype(np.int32)
        return cls(
            *words.numbered(),
            starts,
            sizes[items].astype(np.int32),
            items,
            block["item_id"].combine_chunks(),
        )


def _build_search_udfs(
    benchmark: DataFrame, rules: OverlapRules
) -> list[Callable[..., Column]]:
    """Build one UDF of (text, known spans) per benchmark block. A block exceeds its size limit by at most one item."""
    spark = benchmark.sparkSession
    items = (
        benchmark.selectExpr("CAST(item_id AS STRING) AS item_id", "text")
        .filter("text != ''")
        .distinct()
    )
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    items = with_running_aggregates(
        items, [], ["item_id", "text"], bytes_before=running_sum(item_bytes)
    )
    items = items.selectExpr(
        "item_id", "text", f"coalesce(bytes_before, 0) DIV {rules.block_bytes} AS block"
    )
    return_type = f"n_words bigint, spans {WORD_SPANS_TYPE}, item_ids array<string>"
    search_udfs = []
    with ScratchSpace(spark) as scratch:
        staged = scratch.stage(items, last_block=F.max("block"))
        for block_id in range((staged.figures["last_block"] or 0) + 1):
            phrases = _Phrases.of(
                staged.rows.filter(f"block = {block_id}").toArrow(), rules.window
            )
            search_fn = partial(_search_shard, spark.sparkContext.broadcast(phrases))
            search_udfs.append(
                make_text_udf(spark, search_fn, return_type, rules.shard_bytes)
            )
    return search_udfs


def _find_matches(
    docs: DataFrame, search_udfs: list[Callable[..., Column]]
) -> DataFrame:
    """Run one pass per search UDF, sequentially, and aggregate the spans and item ids of each matching document."""
    docs = docs.selectExpr(f"{_DOC_KEY_EXPR} AS identity", "text")
    pass_dfs = (
        with_struct_fields(docs, search_udf("text", _empty_spans())).drop("text")
        for search_udf in search_udfs
    )
    matches = reduce(
        DataFrame.union,
        (materialize(df.filter("size(spans) > 0")).rows for df in pass_dfs),
    )
    return matches.groupBy("identity").agg(
        *(flatten(collect_set(name)).alias(name) for name in ("spans", "item_ids"))
    )


def _empty_spans() -> Column:
    return lit([]).cast(WORD_SPANS_TYPE)


def _search_shard(
    block: Broadcast[_Phrases], texts: pa.Array, known_spans: pa.Array
) -> pa.Array:
    phrases, words = block.value, _words(texts)
    word_ids, vocabulary = words.numbered()
    index = FmIndex(
        np.insert(word_ids + _FIRST_WORD, words.first[1:], _END_OF_DOCUMENT)
    )
    symbols = (
        pc.add(pc.index_in(phrases.vocabulary, vocabulary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    rows, counts = index.search(symbols[phrases.words], phrases.starts, phrases.sizes)

    # Deduplicate phrases shared by several items to locate each once: equal phrases have the same first row and size.
    matched = np.flatnonzero(counts)
    _, first_idx, inverse_idx = np.unique(
        rows[matched] << 32 | phrases.sizes[matched],
        return_index=True,
        return_inverse=True,
    )
    unique_matches = matched[first_idx]
    positions = index.locate(
        concat_ranges(rows[unique_matches], counts[unique_matches])
    )
    match_idx = np.repeat(np.arange(len(unique_matches)), counts[unique_matches])
    doc_idx = (
        np.searchsorted(words.first + np.arange(len(words.first)), positions, "right")
        - 1
    )
    starts = positions - doc_idx

    known_starts, known_ends = words.from_spans(known_spans)
    ends = starts + phrases.sizes[unique_matches][match_idx]
    doc_idx, item_idx = _join_pairs(
        _distinct_pairs(doc_idx, match_idx),
        _distinct_pairs(inverse_idx, phrases.items[matched]),
    )
    return to_struct_array(
        n_words=words.counts,
        spans=words.merged_spans(
            np.append(starts, known_starts), np.append(ends, known_ends)
        ),
        item_ids=to_list_array(doc_idx, len(texts), phrases.item_ids.take(item_idx)),
    )


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> _Pairs:
    """Sort and deduplicate pairs of 32-bit integers."""
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _join_pairs(left_pairs: _Pairs, right_pairs: _Pairs) -> _Pairs:
    """Join distinct pairs (a, b) and (b, c) on b into distinct pairs (a, c). Every b must occur on both sides."""
    (left, left_keys), (right_keys, right) = left_pairs, right_pairs
    counts = np.bincount(right_keys)
    return _distinct_pairs(
        np.repeat(left, counts[left_keys]),
        right[concat_ranges(sizes_to_offsets(counts)[left_keys], counts[left_keys])],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return Words(StringBuffer.of(texts), SEPARATORS).without(spans)


def _words(texts: pa.Array) -> Words:
    data, offsets = StringBuffer.of(texts)
    return Words(StringBuffer(data.lower(), offsets), SEPARATORS)
