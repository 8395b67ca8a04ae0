"""Repetition-based quality filters that measure how much of a text is covered by duplicate word n-grams and lines.

Each document is evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, try_divide, when

from layered_mart.llm.columns import make_text_udf, with_struct_fields
from layered_mart.llm.words import (
    StringBuffer,
    Words,
    mix64,
    sizes_to_offsets,
    to_struct_array,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
# Thresholds by n-gram length from Rae et al. (2021, table A1), doubled because coverage here counts the first
# occurrence of an n-gram as well as its repeats.
NGRAM_FRACTION_LIMITS = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two are the base rules; shares are fractions of a text's ``word_chars``."""

    min_words: int = 20
    max_repeat_word_percent: int = 30
    max_dup_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=NGRAM_FRACTION_LIMITS.copy
    )
    max_symbol_share: float = 0.10


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail result to each document. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``)
    * ``n_dup_lines`` and ``dup_line_chars``: non-blank lines that duplicate an earlier line
    * ``n_repeat_words``: words covered by repeated 8-grams, including the first occurrence
    * ``dup_<n>gram_chars``: characters covered by repeated n-grams, for each length configured in the rules
    * ``base_failed``, ``kept`` and ``reason`` (the first failed rule)

    A metric exactly at its threshold passes. Null or empty texts have no words and fail as too short.
    """
    sizes = sorted(rules.max_ngram_shares)
    names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "dup_line_chars",
    ]
    names += [f"dup_{size}gram_chars" for size in sizes]
    metrics_schema = ", ".join(f"{name} bigint" for name in names)
    metrics_udf = make_text_udf(
        docs.sparkSession, partial(_compute_metrics, names, sizes), metrics_schema
    )

    def exceeds(metric: str, threshold: float) -> Column:
        return try_divide(metric, "word_chars") > threshold

    violations = {
        "too_short": col("n_words") < rules.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > rules.max_repeat_word_percent * col("n_words"),
        "repeated_lines": exceeds("dup_line_chars", rules.max_dup_line_share),
        **{
            f"repeated_{size}grams": exceeds(
                f"dup_{size}gram_chars", rules.max_ngram_shares[size]
            )
            for size in sizes
        },
        "symbols": exceeds("n_symbols", rules.max_symbol_share),
    }
    reason = coalesce(
        *(when(condition, name) for name, condition in violations.items())
    )
    return with_struct_fields(docs, metrics_udf("text")).withColumns(
        {
            "base_failed": violations["too_short"] | violations["repeated_words"],
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with the input columns unchanged."""
    return (
        evaluate_quality(docs.select(struct("*").alias("row"), "text"), rules)
        .filter("kept")
        .select("row.*")
    )


def _compute_metrics(
    names: list[str], sizes: Collection[int], texts: pa.Array
) -> pa.Array:
    words = Words(StringBuffer.of(texts))
    continuation_offsets = np.flatnonzero(words.texts.is_any_of(_CONTINUATION_BYTES))
    continuation_counts = np.bincount(
        np.searchsorted(words.ends, continuation_offsets, "right"), minlength=len(words)
    )
    char_offsets = sizes_to_offsets(words.ends - words.starts - continuation_counts)

    def sum_per_text(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.text_of[word_indices], weights, len(texts)).astype(
            np.int64
        )

    line_starts, line_ends = _find_repeated_lines(words)
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[words.first]),
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(words.texts.is_any_of(SYMBOLS)), words.texts.offsets
            )
        ),
        "n_dup_lines": sum_per_text(line_starts),
        "dup_line_chars": sum_per_text(
            line_starts, char_offsets[line_ends] - char_offsets[line_starts]
        ),
    }
    for size, starts in _find_repeated_ngrams(words, max([REPEAT_WINDOW, *sizes])):
        # Clip each n-gram at the start of the next one to avoid double-counting words.
        ends = np.minimum(starts + size, np.append(starts[1:], len(words)))
        metrics[f"dup_{size}gram_chars"] = sum_per_text(
            starts, char_offsets[ends] - char_offsets[starts]
        )
        if size == REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_per_text(starts, ends - starts)
    return to_struct_array(**{name: metrics[name] for name in names})


def _find_repeated_ngrams(
    words: Words, max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length with the start positions of the n-grams that repeat within their text.

    A 64-bit rolling hash is seeded with the text index and extended by one word per length. An n-gram
    can only repeat if its prefix does, so each pass checks only the candidates from the previous one.
    """
    word_hashes = mix64(words.numbered()[0])
    text_ends = words.first[1:][words.text_of]
    starts = np.arange(len(words))
    hashes = mix64(~words.text_of)
    for size in range(1, max_size + 1):
        in_bounds = np.flatnonzero(starts + size <= text_ends[starts])
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_BASE + word_hashes[starts + size - 1]
        _, ngram_ids, occurrences = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        repeated = np.flatnonzero(occurrences[ngram_ids] > 1)
        starts = starts[repeated]
        hashes = hashes[repeated]
        yield size, starts


def _find_repeated_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of lines that duplicate an earlier line in the same text."""
    lines_by_text = pc.split_pattern(words.texts.to_arrow(), "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    # Every line except the last in each text is followed by a newline.
    byte_offsets = (
        sizes_to_offsets(pc.binary_length(lines).to_numpy() + 1)[:-1] - text_indices
    )
    word_offsets = np.append(np.searchsorted(words.starts, byte_offsets), len(words))
    is_duplicate = np.diff(word_offsets) > 0
    _, first_seen = np.unique(
        text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy(),
        return_index=True,
    )
    is_duplicate[first_seen] = False
    return word_offsets[:-1][is_duplicate], word_offsets[1:][is_duplicate]
