"""A compressed FM-index (Ferragina and Manzini 2000) over one shard's passages, with vectorized batch search."""

import numpy as np

from meterflow.llm.arrays import RankBitVector, lengths_to_offsets


class WaveletTree:
    """A symbol sequence that supports rank queries, stored in at most two bits per symbol above its entropy.

    Each node splits its symbol range into halves of balanced frequency, so frequent symbols get short paths.
    All nodes share a single bit vector. A negative child index denotes a leaf.
    """

    def __init__(self, sequence: np.ndarray):
        """``sequence`` must contain every symbol from 0 to its maximum, and at least two distinct symbols."""
        self.smaller = lengths_to_offsets(np.bincount(sequence))
        midpoints = self.smaller[:-1] + self.smaller[1:]
        lows = np.array([0])
        highs = np.array([len(midpoints)])
        bits = []
        sizes = []
        splits = []
        children = []
        n_nodes = 1
        while len(lows):
            split = np.clip(
                midpoints.searchsorted(self.smaller[lows] + self.smaller[highs]),
                lows + 1,
                highs - 1,
            )
            size = self.smaller[highs] - self.smaller[lows]
            goes_right = sequence >= np.repeat(split.astype(sequence.dtype), size)
            # The next level lists all left children, then all right children.
            lows = np.concatenate([lows, split])
            highs = np.concatenate([split, highs])
            is_internal = highs - lows > 1
            sequence = np.concatenate(
                [sequence.compress(~goes_right), sequence.compress(goes_right)]
            )
            sequence = sequence[
                np.repeat(is_internal, self.smaller[highs] - self.smaller[lows])
            ]
            bits.append(goes_right)
            sizes.append(size)
            splits.append(split)
            children.append(
                np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T.ravel()
            )
            lows = lows[is_internal]
            highs = highs[is_internal]
            n_nodes = n_nodes + is_internal.sum()
        self.bits = RankBitVector.of(np.concatenate(bits))
        self._splits = np.concatenate(splits)
        self._children = np.concatenate(children)
        self._starts = lengths_to_offsets(np.concatenate(sizes))
        self._ones_before = self.bits.rank(self._starts)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        ranks = np.empty_like(positions)
        active = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(active):
            ones = (
                self.bits.rank(self._starts[nodes] + positions)
                - self._ones_before[nodes]
            )
            goes_right = symbols >= self._splits[nodes]
            positions = np.where(goes_right, ones, positions - ones)
            nodes = self._children[2 * nodes + goes_right]
            if len(at_leaf := np.flatnonzero(nodes < 0)):
                ranks[:, active[at_leaf]] = positions.take(at_leaf, axis=1)
                remaining = np.flatnonzero(nodes >= 0)
                active = active[remaining]
                nodes = nodes[remaining]
                symbols = symbols[remaining]
                positions = positions.take(remaining, axis=1)
        return ranks


class FmIndex:
    """An FM-index over passages given as ``codes[offsets[i]:offsets[i + 1]]``. Matches never span passages.

    Neither the text nor its suffix array is stored, only the Burrows-Wheeler transform (as a wavelet tree) and the
    longest common prefix (LCP) array, which takes one byte per entry for short passages.
    """

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        """``codes`` must be non-empty and contain every code from 0 to its maximum."""
        # Symbol 0 is reserved as the passage terminator.
        text = np.insert(codes.astype(np.int32) + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self._size = len(text)
        # Level k holds the minimum of each block of 2 ** k LCP entries.
        self._least_common = [lcp.astype(np.min_scalar_type(lcp.max()))]
        while len(level := self._least_common[-1]) > 1:
            self._least_common.append(
                np.minimum.reduceat(level, np.arange(0, len(level), 2))
            )

    def matching_statistics(
        self, codes: np.ndarray, offsets: np.ndarray, min_occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match from each position that occurs at least ``min_occurrences`` times.

        ``min_occurrences`` has one value per query passage. All passages are scanned together from right to left. A
        match is extended by backward search and, on failure, truncated to its longest prefix with more
        occurrences (Ohlebusch, Gog and Kuegel 2010). This takes at most two steps per symbol.
        """
        statistics = np.zeros(len(codes), np.int64)
        passages = np.flatnonzero(np.diff(offsets))
        positions = offsets[passages + 1] - 1
        match_lengths = np.zeros(len(passages), np.int64)
        intervals = np.tile([[0], [self._size]], len(passages))
        while len(passages):
            extended = self._prepend(codes[positions] + 1, intervals)
            found = extended[1] - extended[0] >= min_occurrences[passages]
            should_advance = found | (match_lengths == 0)
            intervals = np.where(found, extended, intervals)
            match_lengths = match_lengths + found
            statistics[positions] = match_lengths
            failed = np.flatnonzero(~should_advance)
            intervals[:, failed], match_lengths[failed] = self._shorten(
                intervals[0, failed], intervals[1, failed]
            )
            positions = positions - should_advance
            remaining = np.flatnonzero(positions >= offsets[passages])
            passages = passages[remaining]
            positions = positions[remaining]
            match_lengths = match_lengths[remaining]
            intervals = intervals.take(remaining, 1)
        return statistics

    def _prepend(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one backward search step, mapping a match's suffix array interval to that of symbol + match."""
        in_alphabet = symbols < len(self.transform.smaller) - 1
        symbols = symbols * in_alphabet
        return (
            self.transform.smaller[symbols] + self.transform.rank(symbols, intervals)
        ) * in_alphabet

    def _shorten(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each suffix array interval, and its common prefix length."""
        lengths = np.maximum(self._least_common[0][starts], self._least_common[0][ends])
        parent_intervals = [
            self._skip(starts, lengths, False),
            self._skip(ends, lengths, True),
        ]
        return np.where(lengths > 0, parent_intervals, [[0], [self._size]]), lengths

    def _skip(
        self, bounds: np.ndarray, lengths: np.ndarray, scan_right: bool, level: int = 0
    ) -> np.ndarray:
        """Move interval bounds past all blocks of 2 ** ``level`` entries whose minimum LCP is at least ``lengths``."""

        def skip_block(
            bounds: np.ndarray, lengths: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            blocks = bounds >> level
            can_skip = (self._least_common[level][blocks] >= lengths) & (lengths > 0)
            return (
                np.where(
                    can_skip,
                    (blocks + 1) << level if scan_right else (blocks << level) - 1,
                    bounds,
                ),
                can_skip,
            )

        bounds, can_skip = skip_block(bounds, lengths)
        if len(moved := np.flatnonzero(can_skip)):
            coarse_bounds = self._skip(
                bounds[moved], lengths[moved], scan_right, level + 1
            )
            bounds[moved] = skip_block(coarse_bounds, lengths[moved])[0]
        return bounds


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and each suffix's LCP with its predecessor plus a trailing 0.

    Each passage terminator is treated as a unique symbol, so comparisons stop there and few doublings are needed.
    """
    is_end = text == 0
    ranks = [np.where(is_end, np.cumsum(is_end), text + is_end.sum()).astype(np.int32)]
    span = 1
    while True:
        rank_pairs = ranks[-1].astype(np.int64) << 32 | np.roll(ranks[-1], -span)
        suffix_array = np.argsort(rank_pairs)
        sorted_ranks = np.cumsum(
            np.diff(rank_pairs[suffix_array], prepend=0) != 0, dtype=np.int32
        )
        if sorted_ranks[-1] == len(text):
            break
        ranks.append(np.empty_like(sorted_ranks))
        ranks[-1][suffix_array], span = sorted_ranks, 2 * span
    positions = suffix_array[1:].copy()
    prev_positions = suffix_array[:-1].copy()
    for level, rank in reversed(list(enumerate(ranks))):
        advance = (rank[positions] == rank[prev_positions]) << level
        positions += advance
        prev_positions += advance
    return suffix_array, np.pad(positions - suffix_array[1:], 1)
