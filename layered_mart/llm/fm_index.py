"""An FM-index (Ferragina and Manzini, 2000) over an integer sequence, with vectorized search for batches of phrases."""

from __future__ import annotations

import numpy as np

# Suffix array sampling interval. Positions at multiples of this are stored; the rest are recovered by LF-mapping.
SAMPLE_STEP = 16


class FmIndex:
    """An index of positive ``symbols``: their Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % SAMPLE_STEP == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._is_sampled = RankedBits(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count of each phrase ``symbols[start:start + size]``.

        Uses backward search, stopping early for phrases with no matches. A negative symbol represents
        any symbol that does not occur in the text.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active = np.arange(len(starts))
        for step in range(sizes.max(initial=0)):
            active = active[(sizes[active] > step) & (low[active] < high[active])]
            symbol = symbols[starts[active] + sizes[active] - 1 - step]
            bounds = self._preceding.sorted_rank(
                np.stack([low[active], high[active]]), symbol
            )
            low[active], high[active] = np.where(symbol < 0, 0, bounds)
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


class WaveletTree:
    """A wavelet tree that stores each level's nodes in one bit vector (Claude and Navarro, 2012).

    Levels partition on the least significant bit first, so the symbols are sorted after the last level.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[RankedBits, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            left = symbols.compress(~bits)
            symbols = np.concatenate([left, symbols.compress(bits)])
            self._levels.append((RankedBits(bits), len(left)))

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (the LF-mapping).

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, (bits, n_zeros) in enumerate(self._levels):
            goes_right = (
                bits.at(positions) if symbols is None else (symbols >> level) & 1
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                goes_right, n_zeros + ones_before, positions - ones_before
            )
        return positions


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = np.append(
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & self._bit(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & (self._bit(positions) - 1)
        )

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a zero sentinel and contain no other zeros.

    Uses prefix doubling: each pass sorts only the suffixes that are still tied, by what follows their common prefix.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys <<= symbol_bits
        keys[: size - shift] |= text[shift:]
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        keys = keys[order]
        starts = suffix_array[tied[order]]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied], rank[starts] = starts, np.maximum.accumulate(
            tied * is_boundary[:-1]
        )
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = rank[starts] * size + rank[starts + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array
