"""Suffix array construction and batched pattern search for one shard of training text."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of non-negative `symbols`. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane,
    2007). The initial sort key packs as many symbols as fit into one integer.
    """
    size = len(symbols)
    symbol_bits = int(symbols.max()).bit_length() or 1
    prefix_length = 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    positions = suffixes = np.arange(size)
    while len(positions):
        sort_indices = np.argsort(keys)
        suffix_array[positions] = suffixes = suffixes[sort_indices]
        is_group_start = np.diff(keys[sort_indices], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(positions * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def find_ranges(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each `patterns[start:start + length]`, return the suffix array range with that prefix.

    All ranges are narrowed together by binary search, one symbol at a time. Patterns must not
    contain the sentinel (the last element of `symbols`).
    """

    def lower_bound(
        low: np.ndarray, high: np.ndarray, targets: np.ndarray, depth: int
    ) -> np.ndarray:
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            is_less = symbols[suffix_array[middle] + depth] < targets[pending]
            low[pending[is_less]], high[pending[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
        return low

    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffix_array))
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero((low < high) & (depth < lengths))
        targets = patterns[starts[active] + depth]
        low[active] = lower_bound(low[active], high[active], targets, depth)
        high[active] = lower_bound(low[active], high[active], targets + 1, depth)
    return low, high
