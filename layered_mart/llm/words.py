"""Flat array representations of texts, words and word spans, for vectorized processing without per-word loops."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 20
# Zero-based word index ranges within a document. ``end`` is exclusive.
WORD_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def slices(texts: pa.Array, chunk_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array into slices of texts that start within ``chunk_bytes`` of each other. Always yields at least one."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // chunk_bytes)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive items to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    parent_indices: np.ndarray, num_lists: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group values into ``num_lists`` lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


class StringBuffer(NamedTuple):
    """Byte strings stored as one contiguous buffer with offsets."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> StringBuffer:
        """Build a buffer from the UTF-8 bytes of an Arrow array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def is_any_of(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.data.translate(bytes(byte in byte_values for byte in range(256))), bool
        )


class Words:
    """The words (maximal runs of non-separator bytes) in a batch of texts, indexed across the whole batch.

    Word ``i`` spans bytes ``starts[i]:ends[i]``, and text ``t`` contains words ``first[t]:first[t + 1]``.
    """

    def __init__(self, texts: StringBuffer, separators: bytes = WHITE_SPACE):
        self.texts, self._separators = texts, separators
        is_sep = np.concatenate([[True], texts.is_any_of(separators), [True]])
        is_boundary = is_sep[:-1] != is_sep[1:]
        is_boundary[texts.offsets] = True
        self.starts = np.flatnonzero(is_boundary & ~is_sep[1:])
        self.ends = np.flatnonzero(is_boundary & ~is_sep[:-1])
        self.first = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's vocabulary index and the batch vocabulary."""
        packed = StringBuffer(
            self.texts.data.translate(None, self._separators),
            sizes_to_offsets(self.ends - self.starts),
        )
        encoded = packed.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def from_spans(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text spans (``WORD_SPANS_TYPE``) to batch-wide start and end word indices."""
        base_offsets = np.repeat(
            self.first[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        flat_spans = spans.flatten()
        return (
            base_offsets + flat_spans.field("start").to_numpy(),
            base_offsets + flat_spans.field("end").to_numpy(),
        )

    def merged_spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Invert ``from_spans``, sorting the spans in ascending order and merging overlapping or adjacent ones."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        text_idx = np.searchsorted(self.first, starts, "right") - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
            text_idx[1:] != text_idx[:-1]
        )
        text_idx = text_idx[is_boundary[:-1]]
        starts = starts[is_boundary[:-1]]
        ends = max_ends[is_boundary[1:]]
        return to_list_array(
            text_idx,
            len(self.counts),
            to_struct_array(
                start=starts - self.first[text_idx], end=ends - self.first[text_idx]
            ),
        )

    def without(self, merged_spans: pa.Array) -> pa.Array:
        """Return the texts with the spanned words and their trailing separators removed. Other bytes are preserved."""
        starts, ends = self.from_spans(merged_spans)
        data, offsets = self.texts
        text_ends = offsets[np.searchsorted(self.first, starts, "right")]
        drop_starts = self.starts[starts]
        drop_ends = np.minimum(np.append(self.starts, len(data))[ends], text_ends)
        remaining = b"".join(
            data[start:end]
            for start, end in zip(
                [0, *drop_ends.tolist()], [*drop_starts.tolist(), len(data)]
            )
        )
        offset_shifts = sizes_to_offsets(drop_ends - drop_starts)[
            np.searchsorted(drop_starts, offsets)
        ]
        return (
            StringBuffer(remaining, offsets - offset_shifts)
            .to_arrow()
            .cast(pa.binary())
            .view(pa.string())
        )


def span_word_count_sql(spans_sql: str) -> str:
    """Return a SQL expression that counts the words in merged spans of type ``WORD_SPANS_TYPE``."""
    return f"aggregate({spans_sql}, 0L, (words, span) -> words + span.end - span.start)"
