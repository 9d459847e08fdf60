"""Suffix arrays and longest-common-prefix (LCP) arrays for integer sequences that end with a unique sentinel."""

import numpy as np

from freightmart.llm.arrays import mark_run_starts

_MAX_COMPARISON_BATCH_SIZE = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. Uses prefix doubling, re-sorting only ties in each round."""
    size = len(symbols)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        keys, starts = _sort_by_key(keys, order[tied], size)
        is_first = mark_run_starts(keys)
        order[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_first)
        still_tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = rank[starts] * size + rank[starts + prefix_length]
        prefix_length *= 2
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP array: the common prefix length of each suffix in ``order`` and its predecessor.

    If both suffixes are preceded by the same symbol, the value is that of the previous text position minus one. Only
    the remaining (irreducible) values need direct comparison, which takes O(n log n) even for highly repetitive text
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    irreducible = np.flatnonzero(mark_run_starts(symbols[order - 1]))[1:]
    starts = order[irreducible]
    shift = order[irreducible - 1] - order[irreducible]
    ends = np.arange(len(symbols))
    step = 1
    while len(starts):
        positions = ends[starts, None] + np.arange(step)
        mismatches = symbols.take(positions, mode="clip") != symbols.take(
            positions + shift[:, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        ends[starts] += np.where(has_mismatch, mismatches.argmax(axis=1), step)
        starts = starts[~has_mismatch]
        shift = shift[~has_mismatch]
        step = min(2 * step, 1 + _MAX_COMPARISON_BATCH_SIZE // (len(starts) + 1))
    return np.maximum.accumulate(ends)[order] - order


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative key-value pairs by key. Values must be less than ``value_bound``.

    Where possible, each pair is packed into a single integer, which sorts three times as fast.
    """
    value_bits = value_bound.bit_length()
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & (1 << value_bits) - 1
