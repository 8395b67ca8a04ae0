"""Cross-document substring deduplication using a compacted De Bruijn graph.

Each window of ``k`` words is an edge from the node of its first ``k - 1`` words to the node of its
last ``k - 1``, and a document is a walk through this graph. A junction is a node where walks merge,
diverge, start or end. The graph does not branch between junctions, so any walk that enters such a
path traverses all of it: the path is either fully duplicated or not at all. As in Minkin, Pham and
Medvedev (2017), the graph is compacted by finding the junctions and splitting the walks there.

1. Group consecutive nodes with the same minimizer (Roberts et al., 2004) into runs, giving about
   one row per twenty edges. Junctions can only occur in runs that share their minimizer with a
   different run, and only matter if that minimizer appears in multiple documents.
2. Join one representative of each candidate run to its document and expand it into nodes. A node
   with more than one distinct incoming or outgoing edge is a junction.
3. Join the junctions to all occurrences of their runs, and then to the documents. Each path's
   words are read from the source text and hashed, so paths count as duplicates only if their
   texts match.

A 64-bit hash collision between minimizers or nodes only adds an extra split, applied consistently to
every occurrence of the path. The three joins with the documents reuse a single shuffle of the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from layered_mart.llm.columns import make_text_udf
from layered_mart.llm.words import (
    WORD_SPANS_TYPE,
    StringBuffer,
    Words,
    to_list_array,
    mix64,
    concat_ranges,
    to_struct_array,
    span_word_count_sql,
)
from layered_mart.operators.skew import is_hot_key
from layered_mart.storage.scratch import ScratchSpace, StagedRows, materialize

WINDOW = 50
_POSITION_COLUMNS = ("doc_id", "variant", "start")
_DIGEST_BYTES = 16
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_duplicate_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the words covered by any window that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against
    the original input, and repeats within a document are kept. Returns one row per input row, with only
    ``doc_id``, ``text`` (after removal), ``n_words``, ``n_removed`` and the removed ``spans``.
    Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching.
    """
    keyed_docs = _to_keyed_docs(docs)
    # With a plain comparison, Spark would infer a filter on one scan of the texts, preventing shuffle reuse.
    duplicates = _find_repeated_paths(keyed_docs, window).filter(
        "doc_id IS DISTINCT FROM lowest"
    )
    remove_udf = make_text_udf(
        docs.sparkSession,
        _remove_spans,
        f"text string, n_words bigint, spans {WORD_SPANS_TYPE}",
    )
    return (
        _with_markers(keyed_docs, duplicates, struct("start", "end"), "left")
        .select("walk.doc_id", inline(array(remove_udf("text", "marks"))))
        .selectExpr(
            "doc_id",
            "text",
            "n_words",
            f"{span_word_count_sql('spans')} AS n_removed",
            "spans",
        )
    )


def find_repeated_paths(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return every occurrence of the maximal non-branching paths shared by multiple documents.

    The columns are ``path`` (a digest of its words), ``doc_id``, the word offsets ``start`` and ``end``
    (exclusive) in that document, and ``first_doc_id``, the smallest id of a document containing the path.
    """
    paths = _find_repeated_paths(_to_keyed_docs(docs), window)
    return paths.selectExpr("path", "doc_id", "start", "end", "lowest AS first_doc_id")


def _to_keyed_docs(docs: DataFrame) -> DataFrame:
    """Key each text by ``walk``, a non-null struct of id and text hash that distinguishes rows with the same id."""
    return docs.selectExpr(
        "struct(CAST(doc_id AS BIGINT) AS doc_id, hash(text) AS variant) AS walk",
        "text",
    )


def _find_repeated_paths(keyed_docs: DataFrame, window: int) -> DataFrame:
    if window < 2:
        raise ValueError("a window must have at least two words")

    def flat_map(
        df: DataFrame, extract: Callable[..., pa.Array], fields: str, *columns: str
    ) -> DataFrame:
        extract_udf = make_text_udf(
            df.sparkSession, partial(extract, window - 1), f"array<struct<{fields}>>"
        )
        return df.select("walk.*", inline(extract_udf("text", *columns)))

    with ScratchSpace(keyed_docs.sparkSession) as scratch:
        docs_with_id = keyed_docs.filter("walk.doc_id IS NOT NULL")
        runs = flat_map(
            docs_with_id,
            _extract_minimizer_runs,
            "minimizer: bigint, course: bigint, start: int, end: int",
            "walk.doc_id",
        )
        candidates = materialize(_find_junction_candidates(scratch.stage(runs))).rows
    representatives = _with_markers(
        keyed_docs,
        candidates.filter(col("model") == struct(*_POSITION_COLUMNS)),
        struct("start", "end"),
    )
    nodes = flat_map(
        representatives,
        _extract_nodes,
        "node: bigint, course: bigint, start: int, step: int",
        "walk.doc_id",
        "marks",
    )
    junctions_by_run = _filter_multi_value_keys(
        nodes, "node", "course", "start", "step"
    ).groupBy(struct(*_POSITION_COLUMNS).alias("model"))
    junctions = candidates.join(
        junctions_by_run.agg(collect_list("step").alias("steps")), "model"
    )
    docs_with_junctions = _with_markers(
        keyed_docs, junctions.withColumn("step", explode("steps")), expr("start + step")
    )
    paths = flat_map(
        docs_with_junctions,
        _extract_paths,
        "path: binary, start: bigint, end: bigint",
        "marks",
    )
    return _filter_multi_value_keys(
        paths, "path", "doc_id", "path", "start", "end", "lowest"
    )


def _find_junction_candidates(stretches: StagedRows) -> DataFrame:
    """Return the runs that may contain a junction. ``model`` is the position of each run's representative copy.

    Hot minimizers that would fill a whole partition are salted. Their runs all bypass the filter,
    which at worst causes some to be expanded unnecessarily.
    """
    runs = stretches.rows
    n_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = is_hot_key(runs, ["minimizer"], max(stretches.count // n_partitions, 1))
    runs = runs.withColumn(
        "salt", when(is_hot, pmod(F.hash(*_POSITION_COLUMNS), lit(n_partitions)))
    )
    by_minimizer = Window.partitionBy("minimizer", "salt")
    by_context = Window.partitionBy("minimizer", "salt", "course")
    contexts_differ, is_shared = (
        F.min(name).over(by_minimizer) != F.max(name).over(by_minimizer)
        for name in ("course", "doc_id")
    )
    candidates = runs.withColumn("forks", is_hot | contexts_differ & is_shared).filter(
        "forks"
    )
    return candidates.select(
        *_POSITION_COLUMNS,
        "end",
        F.min(struct(*_POSITION_COLUMNS)).over(by_context).alias("model"),
    )


def _filter_multi_value_keys(
    df: DataFrame, key_col: str, value_col: str, *columns: str
) -> DataFrame:
    """Return the document key and ``columns`` for rows whose ``key_col`` has multiple distinct values.

    Values are aggregated before the shuffle, and ``lowest`` is their minimum. The join back is salted:
    each key's summary records which of the 64 salts its rows use and is replicated only for those.
    """
    df = df.withColumn("salt", expr("pmod(hash(doc_id, variant, start), 64)"))
    summaries = df.groupBy(key_col).agg(
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
        expr("bit_or(shiftleft(1L, salt)) AS salts"),
    )
    multi_value_keys = summaries.filter("lowest != highest").selectExpr(
        key_col, "lowest", "salts", "explode(sequence(0, 63)) AS salt"
    )
    multi_value_keys = multi_value_keys.filter("getbit(salts, salt) = 1").drop("salts")
    return df.join(multi_value_keys, [key_col, "salt"]).select(
        "doc_id", "variant", *columns
    )


def _with_markers(
    keyed_docs: DataFrame, marker_rows: DataFrame, marker: Column, how: str = "inner"
) -> DataFrame:
    """Join each document to its sorted, distinct markers as ``marks``, an array bounded by its word count."""
    # The join key types must match exactly, or Spark casts the document key and shuffles the texts again.
    by_doc = marker_rows.withColumn(
        "walk", expr("struct(doc_id, coalesce(variant, 0) AS variant)")
    ).groupBy("walk")
    return keyed_docs.join(
        by_doc.agg(sort_array(collect_set(marker)).alias("marks")), "walk", how
    )


class _HashedDocuments:
    """A batch of documents that supports constant-time polynomial hashing of any word range."""

    def __init__(self, texts: pa.Array, doc_ids: pa.Array):
        self.words = Words(StringBuffer.of(texts))
        word_ids, vocabulary = self.words.numbered()
        vocabulary_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
        )
        self._hashes = np.append(vocabulary_hashes[word_ids], np.uint64(0))
        self._terminals = mix64(doc_ids.fill_null(0).to_numpy())
        weighted = self._hashes * self._powers(_HASH_BASE)
        self._sums, self._inverses = np.cumsum(weighted) - weighted, self._powers(
            pow(_HASH_BASE, -1, 2**64)
        )

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self._hashes), base, np.uint64))

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def course(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each range with one word of context on each side, using a per-document sentinel at text boundaries."""
        text_indices = self.words.text_of[starts]
        prev_hashes = np.where(
            starts > self.words.first[text_indices],
            self._hashes[starts - 1],
            self._terminals[text_indices],
        )
        next_hashes = np.where(
            ends < self.words.first[text_indices + 1],
            self._hashes[ends],
            self._terminals[text_indices],
        )
        return (mix64(mix64(prev_hashes) + self.hash(starts, ends)) + next_hashes).view(
            np.int64
        )


def _extract_minimizer_runs(
    node_words: int, texts: pa.Array, doc_ids: pa.Array
) -> pa.Array:
    """Return each document's runs of nodes ``start:end`` whose minimizer (lowest-hash n-gram) has the same position."""
    hashed_docs = _HashedDocuments(texts, doc_ids)
    words = hashed_docs.words
    minimizer_words = max(node_words // 3, 1)
    positions = np.arange(max(len(words) - minimizer_words + 1, 0))
    # Pack the position into the low 32 bits so the minimum key includes its position and ties go to the leftmost.
    keys = (
        hashed_docs.hash(positions, positions + minimizer_words).view(np.int64)
        >> 32
        << 32
    ) | positions
    nodes = concat_ranges(
        words.first[:-1], np.maximum(words.counts - node_words + 1, 0)
    )
    min_positions = (
        _sliding_minimum(keys, node_words - minimizer_words + 1)[nodes] & 0xFFFFFFFF
    )
    run_bounds = np.flatnonzero(np.diff(min_positions, prepend=-1, append=-1))
    minimizer_starts = min_positions[run_bounds[:-1]]
    starts = nodes[run_bounds[:-1]]
    ends = nodes[run_bounds[1:] - 1] + 1
    text_indices = words.text_of[starts]
    runs = to_struct_array(
        minimizer=hashed_docs.hash(
            minimizer_starts, minimizer_starts + minimizer_words
        ).view(np.int64),
        course=hashed_docs.course(starts, ends - 1 + node_words),
        start=(starts - words.first[text_indices]).astype(np.int32),
        end=(ends - words.first[text_indices]).astype(np.int32),
    )
    return to_list_array(text_indices, len(texts), runs)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_nodes(
    node_words: int, texts: pa.Array, doc_ids: pa.Array, stretches: pa.Array
) -> pa.Array:
    """Expand runs into nodes, each with its offset in the run (``step``) and a hash of its in- and out-edges."""
    hashed_docs = _HashedDocuments(texts, doc_ids)
    starts, ends = hashed_docs.words.from_spans(stretches)
    positions = concat_ranges(starts, ends - starts)
    starts = np.repeat(starts, ends - starts)
    text_indices = hashed_docs.words.text_of[positions]
    nodes = to_struct_array(
        node=hashed_docs.hash(positions, positions + node_words).view(np.int64),
        course=hashed_docs.course(positions, positions + node_words),
        start=(starts - hashed_docs.words.first[text_indices]).astype(np.int32),
        step=(positions - starts).astype(np.int32),
    )
    return to_list_array(text_indices, len(texts), nodes)


def _extract_paths(node_words: int, texts: pa.Array, junctions: pa.Array) -> pa.Array:
    """Return the word span from each junction through the next, with a cryptographic digest of its words."""
    text_indices = []
    digests = []
    starts = []
    ends = []
    for text_index, (text, positions) in enumerate(
        zip(texts.cast(pa.large_binary()).to_pylist(), junctions.to_pylist())
    ):
        words = text.split()
        for start, next_start in pairwise(positions):
            text_indices.append(text_index)
            digests.append(
                sha256(b" ".join(words[start : next_start + node_words])).digest()[
                    :_DIGEST_BYTES
                ]
            )
            starts.append(start)
            ends.append(next_start + node_words)
    paths = to_struct_array(
        path=pa.array(digests, pa.binary()),
        start=np.array(starts, np.int64),
        end=np.array(ends, np.int64),
    )
    return to_list_array(np.array(text_indices, np.int64), len(texts), paths)


def _remove_spans(texts: pa.Array, copies: pa.Array) -> pa.Array:
    words = Words(StringBuffer.of(texts))
    spans = words.merged_spans(*words.from_spans(copies))
    return to_struct_array(text=words.without(spans), n_words=words.counts, spans=spans)
