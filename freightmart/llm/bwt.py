"""Burrows-Wheeler transforms (BWTs) of string collections, merged by iterative interleave refinement.

Merging preserves the order of each shard's suffixes, so the only unknown is the interleave: which shard each merged
row comes from. If the interleave is correct for the first h symbols, a stable bucket sort of its rows by BWT symbol
makes it correct for h + 1 (Holt and McMillan, 2014). The round in which two adjacent rows first separate gives their
longest common prefix (LCP) length (Egidi and Manzini, 2017). No suffix is compared or sorted again. The BWTs also
provide earlier symbols, so each round can process a stride of several symbols.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from freightmart.llm.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from freightmart.llm.suffix_array import build_suffix_array

END = 0
MAX_STRIDE = 7


class ShardBWT(NamedTuple):
    """A shard's BWT and suffix array: the preceding symbol and start offset of each suffix, in sorted order."""

    symbols: np.ndarray
    starts: np.ndarray


class MergedBWT(NamedTuple):
    """The source shard of each suffix and its LCP length with the previous suffix, in merged sort order."""

    interleave: np.ndarray
    common_prefixes: np.ndarray

    def weave(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Interleave one column per shard, such as its symbols or start offsets, into merged order."""
        merged = np.empty(len(self.interleave), columns[0].dtype)
        for shard_id, column in enumerate(columns):
            merged[self.interleave == shard_id] = column
        return merged


def build_bwt(strings: np.ndarray) -> ShardBWT:
    """Build the BWT of concatenated byte strings, each terminated by ``END``. Earlier terminators sort first."""
    end_positions = np.flatnonzero(strings == END)
    symbols = strings.astype(np.int64) + len(end_positions)
    symbols[end_positions] = np.arange(len(end_positions))
    starts = build_suffix_array(symbols)
    return ShardBWT(strings[starts - 1], starts)


def merge(shards: Sequence[np.ndarray], rounds: int, stride: int = 1) -> MergedBWT:
    """Merge the BWT symbols of the given shards, ordering the suffixes by ``stride`` more symbols in each round.

    LCP lengths are counted in whole strides, up to ``rounds`` of them, and never extend past the end of a string.
    """
    shard_offsets = lengths_to_offsets([len(shard) for shard in shards])
    lf_mapping = np.concatenate(
        [_last_to_first(shard) + offset for shard, offset in zip(shards, shard_offsets)]
    )
    prefixes, strided_lf = _pack_prefixes(np.concatenate(shards), lf_mapping, stride)

    # Each merged row is stored as its global index across shards, which avoids rank queries on the interleave.
    # The first round merges the shards' sorted prefixes, fixing the buckets and the rows whose string ends in them.
    rows = np.argsort(prefixes, kind="stable")
    is_bucket_start = mark_run_starts(prefixes[rows])
    is_terminated = prefixes[rows] & 0xFF == END
    terminated_positions = np.flatnonzero(is_terminated)
    terminated_rows = rows[terminated_positions]
    may_tie = ~is_bucket_start & ~is_terminated
    bucket_ids = np.empty_like(rows)
    bucket_ids[rows] = np.cumsum(is_bucket_start)
    partitioner = _make_bucket_partitioner(bucket_ids[strided_lf])

    is_tied = may_tie
    tied_rounds = may_tie.astype(np.min_scalar_type(rounds))
    for _ in range(1, rounds):
        permutation = partitioner(rows)
        rows = strided_lf.take(rows.take(permutation))
        rows[terminated_positions] = terminated_rows
        is_tied = may_tie & ~mark_run_starts(
            np.cumsum(~is_tied, dtype=np.int32).take(permutation)
        )
        tied_rounds += is_tied
    return MergedBWT(
        offsets_to_segment_ids(shard_offsets)[rows],
        tied_rounds.astype(np.int64) * stride,
    )


def _last_to_first(symbols: np.ndarray) -> np.ndarray:
    """Compute the LF mapping: for each BWT row, the row of the suffix that starts one symbol earlier."""
    lf_mapping = np.empty(len(symbols), np.int64)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    return lf_mapping


def _pack_prefixes(
    symbols: np.ndarray, lf_mapping: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's first ``stride`` symbols packed as an integer, and the LF mapping applied ``stride`` times."""
    packed = np.zeros(len(symbols), np.int64)
    rows = np.arange(len(symbols))
    for step in range(stride):
        symbol = symbols.take(rows)
        packed = (packed | symbol.astype(np.int64) << 8 * step) * (symbol != END)
        rows = lf_mapping.take(rows)
    prefixes = np.empty_like(packed)
    prefixes[rows] = packed
    return prefixes, rows


def _make_bucket_partitioner(
    bucket_ids: np.ndarray,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns the permutation that stably sorts the given rows by bucket."""
    index_bits = len(bucket_ids).bit_length()
    dtype = np.min_scalar_type(int(bucket_ids.max()) << index_bits)
    bucket_keys = (bucket_ids << index_bits).astype(dtype)
    positions = np.arange(len(bucket_ids), dtype=dtype)
    return lambda rows: (
        np.sort(bucket_keys.take(rows) | positions) & (1 << index_bits) - 1
    ).astype(np.int64)
