"""Conservative pre-tokenization at guaranteed token boundaries, and a compact hash table for the segments.

A BPE tokenizer encodes each pre-token (a word with its leading space, a number, a run of
punctuation) independently, so its encoding can be cached instead of recomputed. If the bytes around
a boundary are ambiguous, the text is not split there, and the segment contains several pre-tokens.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterable
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from layered_mart.llm.words import WHITE_SPACE, StringBuffer, mix64

KEY_BYTES = 32
# The last byte of a key stores the length.
MAX_KEYED_BYTES = KEY_BYTES - 1

_PUNCTUATION = string.punctuation.encode()
_BEFORE_SPACE, _BEFORE_PUNCTUATION = 1, 2
_KEY_MASKS = (np.tri(KEY_BYTES, k=-1, dtype=np.uint8) * 0xFF).view(np.uint64)
_KEY_WEIGHTS = mix64(np.arange(KEY_BYTES // 8)) | np.uint64(1)


def find_pretoken_offsets(
    texts: StringBuffer, special_tokens: Iterable[bytes]
) -> np.ndarray:
    """Return the byte offsets of the segment boundaries, including the boundaries of the texts themselves.

    Splits before ASCII whitespace that follows non-whitespace, and before ASCII punctuation
    that follows a letter or digit, but never inside a special token.
    """
    padded = np.frombuffer(b"\0\0" + texts.data, np.uint8)
    positions = np.flatnonzero(texts.is_any_of(WHITE_SPACE + _PUNCTUATION))
    min_level = np.where(
        padded[positions + 2] <= ord(" "), _BEFORE_SPACE, _BEFORE_PUNCTUATION
    )
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[positions] = (
        _build_boundary_table()[
            padded[positions].astype(np.uint16) << 8 | padded[positions + 1]
        ]
        >= min_level
    )
    for token in special_tokens:
        start = texts.data.find(token)
        while start >= 0:
            is_boundary[start + 1 : start + len(token)] = False
            start = texts.data.find(token, start + 1)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


@cache
def _build_boundary_table() -> np.ndarray:
    """Build a lookup table from a character's last two bytes to the most permissive split level allowed after it."""
    table = np.full((256, 256), _BEFORE_SPACE, np.uint8)
    for char in map(chr, range(0x3001)):
        encoded = char.encode()
        suffix_idx = (
            (slice(None), encoded[0]) if len(encoded) == 1 else tuple(encoded[-2:])
        )
        if char.isspace():
            table[suffix_idx] = 0
        elif (
            char in string.digits
            or len(encoded) <= 2
            and unicodedata.normalize("NFC", char).lower().isalpha()
        ):
            table[suffix_idx] = _BEFORE_PUNCTUATION
    return table.ravel()


def pack_keys(segments: StringBuffer, indices: np.ndarray) -> np.ndarray:
    """Pack each selected segment losslessly into a row of 64-bit integers. None may exceed ``MAX_KEYED_BYTES``."""
    starts = segments.offsets[indices]
    sizes = segments.offsets[indices + 1] - starts
    windows = sliding_window_view(
        np.frombuffer(segments.data + bytes(KEY_BYTES), np.uint8), KEY_BYTES
    )
    keys = windows[starts].view(np.uint64) & _KEY_MASKS.take(sizes, axis=0)
    keys.view(np.uint8)[:, -1] = sizes
    return keys


class PretokenTable:
    """A vectorized linear-probing hash table that assigns ids to up to ``capacity`` keys in insertion order."""

    def __init__(self, capacity: int):
        self.capacity, self.size = capacity, 0
        self._keys = np.zeros((capacity, KEY_BYTES // 8), np.uint64)
        self._slots = np.full(2 << max(capacity - 1, 0).bit_length(), -1, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or -1 if it is not in the table."""
        key_ids = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            stored_ids = self._slots.take(slots, mode="wrap")
            occupied = np.flatnonzero(stored_ids >= 0)
            stored_ids = stored_ids[occupied]
            pending = pending[occupied]
            slots = slots[occupied]
            # View each row's four comparison results as one 32-bit integer to check them all at once.
            is_match = (
                self._keys.take(stored_ids, axis=0) != keys.take(pending, axis=0)
            ).view(np.uint32).ravel() == 0
            key_ids[pending[is_match]] = stored_ids[is_match]
            pending = pending[~is_match]
            slots = slots[~is_match] + 1
        return key_ids

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, which must be distinct, absent from the table and fit within its remaining capacity."""
        key_ids = np.arange(self.size, self.size + len(keys))
        slots = self._home(keys)
        self._keys[key_ids], self.size = keys, self.size + len(keys)
        while len(key_ids):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = key_ids[is_free]
            collided = self._slots[slots] != key_ids
            key_ids = key_ids[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return mix64(keys @ _KEY_WEIGHTS).view(np.int64) & (len(self._slots) - 1)
