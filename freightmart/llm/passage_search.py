"""Task-level logic for each step of duplicate passage detection; ``repeated_passages`` orchestrates the steps.

A *window* is a substring of the minimum match length. Its *anchor* (minimiser) is the minimum hash of its k-grams, so
identical windows have the same anchor. A *segment* is a run of consecutive windows that share an anchor. Texts are
partitioned into *blocks*, and anchors into *buckets*.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from freightmart.llm.arrays import (
    mark_run_starts,
    sliding_int64_view,
    list_array,
    numbered,
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    struct_array,
)
from freightmart.llm.bwt import END, MAX_STRIDE, merge, build_bwt
from freightmart.llm.parcels import ShuffleRouter, unpack_blocks
from freightmart.llm.texts import Texts, hash_spans

ANCHOR = np.dtype([("anchor", "<u4"), ("count", "u1")])
VERDICT = np.dtype([("start", "<u4"), ("repeated", "<u4")])
_HOT_COUNT = 255
_HOT_SHARE = 1 / 8
_HASHED_AT_ONCE = 1 << 15
_MERGED_AT_ONCE = 1024
_SHARDS = 2
_NO_DOC = np.iinfo(np.int64).max


class _Segments(NamedTuple):
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray) -> "_Segments":
        return _Segments(*(column[selection] for column in self))


class _DuplicateSegments(NamedTuple):
    """Duplicate segments within a block, with the start offset of each one's first occurrence."""

    segments: _Segments
    originals: np.ndarray


class _Block:
    """The deduplicated text parts of a block, sorted by the earliest document containing each part."""

    def __init__(self, rows: pa.Table):
        keys = rows.drop_columns("part").append_column(
            "row", pa.array(np.arange(len(rows)))
        )
        aggregations = [("first_doc", "min"), ("copies", "sum"), ("row", "min")]
        distinct = keys.group_by(["text_key", "offset"], use_threads=False).aggregate(
            aggregations
        )
        self.parts = distinct.sort_by(
            [(name, "ascending") for name in ("first_doc_min", "text_key", "offset")]
        )
        self.texts = Texts.of(rows["part"].take(self.parts["row_min"]))

    def part_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts.offsets, positions, "right") - 1

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        return self.parts["first_doc_min"].to_numpy()[self.part_at(positions)]


@dataclass(frozen=True)
class PassageSearch:
    """Finds duplicate windows of ``length`` bytes, using one block and one bucket per address of router ``post``."""

    length: int
    post: ShuffleRouter

    @property
    def _reach(self) -> int:
        """Number of k-grams per window, which is also the maximum number of windows per segment."""
        return min(self.length * 2 // 5 + 1, 8 * VERDICT["repeated"].itemsize)

    @property
    def segment(self) -> np.dtype:
        symbols_field = ("symbols", "u1", (self.length + self._reach,))
        return np.dtype(
            [("anchor", "<u4"), ("start", "<u4"), ("doc", "<i8"), symbols_field]
        )

    def count_anchors(self, block: int, rows: pa.Table) -> pa.Table:
        """Step 1, per block: count anchor occurrences and send each count to the anchor's bucket."""
        anchors, counts = np.unique(
            self._segments(_Block(rows).texts).anchors, return_counts=True
        )
        records = np.empty(len(anchors), ANCHOR)
        records["anchor"], records["count"] = anchors, np.minimum(counts, _HOT_COUNT)
        return self.post.send(records, anchors >> 32, block)

    def find_shared_anchors(self, bucket: int, shuffle_blocks: pa.Table) -> pa.Table:
        """Step 2, per bucket: send each block its anchors that occur more than once. Only these can be in a duplicate.

        An anchor is flagged as hot (``_HOT_COUNT``) only if it would take up a large share of the bucket. A fixed
        threshold would flag more anchors as the corpus grows, and sending their windows individually costs ten times
        as much.
        """
        records, block_ids, _ = unpack_blocks(shuffle_blocks, ANCHOR)
        codes, _ = numbered(records["anchor"].copy())
        counts = np.bincount(codes, records["count"])[codes]
        shared = records[counts > 1]
        max_counts = np.where(
            counts >= _HOT_SHARE * len(records), _HOT_COUNT, _HOT_COUNT - 1
        )
        shared["count"] = np.minimum(counts, max_counts)[counts > 1]
        return self.post.send(shared, block_ids[counts > 1], bucket)

    def send_segments(self, rows: pa.Table, shared: pa.Table) -> pa.Table:
        """Step 3, per block: send each distinct segment with a shared anchor to that anchor's bucket."""
        block = _Block(rows)
        segments, _ = self._candidates(block.texts, shared)
        records = np.empty(len(segments.starts), self.segment)
        records["anchor"], records["start"] = segments.anchors, segments.starts
        records["doc"], records["symbols"] = block.doc_at(
            segments.starts
        ), self._symbols(block.texts, segments)
        return self.post.send(records, segments.anchors >> 32, rows["block"][0].as_py())

    def judge_segments(self, bucket: int, shuffle_blocks: pa.Table) -> pa.Table:
        """Step 4, per bucket: send each block a bitmask per segment of the windows found in an earlier document.

        Identical segments are evaluated once, using their minimum document id.
        """
        records, block_ids, _ = unpack_blocks(shuffle_blocks, self.segment)
        codes, distinct = _deduplicate_segments(records)
        doc_ids = records["doc"].copy()
        repeat_masks = np.zeros(len(records), VERDICT["repeated"])
        for window, min_doc_ids in enumerate(self._first_holders(distinct).T):
            repeat_masks |= (min_doc_ids.take(codes) < doc_ids).astype(
                repeat_masks.dtype
            ) << window
        verdicts = np.empty(len(records), VERDICT)
        verdicts["start"], verdicts["repeated"] = records["start"], repeat_masks
        has_repeats = verdicts["repeated"] > 0
        return self.post.send(verdicts[has_repeats], block_ids[has_repeats], bucket)

    def collect_spans(self, rows: pa.Table, shuffle_blocks: pa.Table) -> pa.Table:
        """Step 5, per block: return the byte spans of repeated windows for each part with spans or duplicates."""
        block = _Block(rows)
        verdicts, _, _ = unpack_blocks(
            shuffle_blocks.filter(shuffle_blocks["is_verdict"]), VERDICT
        )
        is_repeat = np.zeros(len(block.texts.data), bool)
        for window in range(self._reach):
            is_repeat[
                verdicts["start"][verdicts["repeated"] >> window & 1 == 1] + window
            ] = True
        for dups, originals in self._candidates(
            block.texts, shuffle_blocks.filter(pc.invert(shuffle_blocks["is_verdict"]))
        )[1]:
            is_later = np.repeat(
                block.doc_at(dups.starts) > block.doc_at(originals), dups.windows
            )
            is_repeat[concat_ranges(dups.starts, dups.windows)] = (
                is_later | is_repeat[concat_ranges(originals, dups.windows)]
            )

        runs = block.texts.runs(is_repeat)
        shift = np.repeat(
            block.parts["offset"].to_numpy() - block.texts.offsets[:-1],
            np.diff(runs.offsets),
        )
        spans = struct_array(
            start=runs.starts + shift, end=runs.ends + shift + self.length - 1
        )
        dups = block.parts["copies_sum"].to_numpy()
        columns = {
            "text_key": block.parts["text_key"],
            "first_doc": block.parts["first_doc_min"],
            "copies": dups,
        }
        result = pa.table({**columns, "spans": list_array(spans, runs.offsets)})
        return result.filter((dups > 1) | (np.diff(runs.offsets) > 0))

    def _first_holders(self, segments: np.ndarray) -> np.ndarray:
        """Return the minimum id of the documents containing each window of the given distinct segments.

        Segments with different anchors never share a window, so they are merged in batches that fit the CPU cache.
        """
        is_window = segments["symbols"][:, self.length - 1 : -1] != END
        min_doc_ids = np.where(is_window, segments["doc"][:, None], _NO_DOC)
        candidates = np.flatnonzero(
            self._may_share_window(segments["symbols"], is_window)
        )
        batch_ids = segments["anchor"][candidates] % (
            len(candidates) // _MERGED_AT_ONCE + 1
        )
        order = np.argsort(batch_ids, kind="stable")
        for batch in np.split(
            candidates[order], np.flatnonzero(mark_run_starts(batch_ids[order]))
        )[1:]:
            min_doc_ids[batch] = self._earliest_docs(
                np.array_split(segments[batch], min(_SHARDS, len(batch)))
            )
        return min_doc_ids

    def _may_share_window(
        self, symbols: np.ndarray, is_window: np.ndarray
    ) -> np.ndarray:
        """Flag segments with a duplicate window hash. The rest cannot match and can skip the merge.

        Anchors cover far fewer bytes than windows, so more segments share one by chance as the corpus grows.
        """
        columns, (base,) = np.ascontiguousarray(symbols.T), odd_multipliers(1)
        base_power = np.uint64(pow(int(base), self.length, 2**64))
        rolling_hash = np.zeros(len(symbols), np.uint64)
        hashes = []
        id_bits = len(symbols).bit_length()
        segment_ids = np.arange(len(symbols), dtype=np.uint64)
        for window, column in enumerate(columns[:-1], 1 - self.length):
            rolling_hash += column
            rolling_hash *= base
            if window >= 0:
                hashes.append(
                    (rolling_hash >> id_bits << id_bits | segment_ids)[
                        is_window[:, window]
                    ]
                )
                rolling_hash -= columns[window] * base_power
        packed = np.concatenate(hashes)
        packed.sort()
        dup_indices = np.flatnonzero(~mark_run_starts(packed >> id_bits))
        may_share = np.zeros(len(symbols), bool)
        may_share[
            packed[np.append(dup_indices - 1, dup_indices)] & (1 << id_bits) - 1
        ] = True
        return may_share

    def _earliest_docs(self, shards: list[np.ndarray]) -> np.ndarray:
        """Merge the shards' BWTs and return the minimum document id in each window's LCP interval."""
        transforms = []
        doc_ids = []
        starts = []
        lengths = []
        offset = 0
        for shard in shards:
            symbols = shard["symbols"]
            sizes = (symbols != END).sum(axis=1) + 1
            bwt = build_bwt(symbols[np.arange(symbols.shape[1]) < sizes[:, None]])
            transforms.append(bwt._replace(starts=bwt.starts + offset))
            doc_ids.append(np.repeat(shard["doc"], sizes))
            starts.append(lengths_to_offsets(sizes)[:-1] + offset)
            lengths.append(sizes - 1)
            offset += len(bwt.symbols)

        stride = max(
            divisor
            for divisor in range(1, MAX_STRIDE + 1)
            if self.length % divisor == 0
        )
        merged = merge(
            [bwt.symbols for bwt in transforms], self.length // stride, stride
        )
        suffixes = merged.weave([bwt.starts for bwt in transforms])
        intervals = run_offsets(merged.common_prefixes < self.length)
        min_doc_ids = np.concatenate(doc_ids)
        min_doc_ids[suffixes] = np.repeat(
            np.minimum.reduceat(min_doc_ids[suffixes], intervals[:-1]),
            np.diff(intervals),
        )
        window = np.arange(self._reach)
        by_window = min_doc_ids.take(
            np.concatenate(starts)[:, None] + window, mode="clip"
        )
        return np.where(
            window + self.length <= np.concatenate(lengths)[:, None], by_window, _NO_DOC
        )

    def _segments(self, texts: Texts) -> _Segments:
        """Group windows into segments, skipping any that span two texts. An anchor's upper 32 bits are its bucket."""
        parts = np.flatnonzero(texts.lengths >= self.length)
        range_starts = texts.offsets[parts]
        range_ends = texts.offsets[parts + 1] - self.length + 1
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[range_starts] = is_boundary[range_ends] = True
        starts, hashes = [], []
        for offset in range(0, range_ends[-1], _HASHED_AT_ONCE):
            min_hashes = self._least_hashes(
                texts.data[offset : offset + _HASHED_AT_ONCE + self.length - 1]
            )
            run_starts = np.flatnonzero(
                mark_run_starts(min_hashes)
                | is_boundary[offset : offset + len(min_hashes)]
            )
            starts.append(run_starts + offset)
            hashes.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        hashes = np.concatenate(hashes)
        ends = np.append(starts[1:], range_ends[-1])
        in_range = starts < np.repeat(
            range_ends,
            np.diff(np.searchsorted(starts, range_starts), append=len(starts)),
        )

        # Split long runs, since periodic text can keep the same anchor indefinitely.
        n_segments = in_range * -((starts - ends) // self._reach)
        starts = (
            np.repeat(starts, n_segments) + concat_ranges(0, n_segments) * self._reach
        )
        windows = np.minimum(np.repeat(ends, n_segments) - starts, self._reach)
        return _Segments(starts, windows, self._anchors(np.repeat(hashes, n_segments)))

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        width = self.length - self._reach + 1
        words64 = sliding_int64_view(data) & 256 ** min(width, 8) - 1
        words64 ^= words64 >> 32
        shifts = [*range(0, width - 8, 8), max(width - 8, 0)]
        hashes = np.zeros(len(data) - width + 1, np.uint64)
        for shift, multiplier in zip(shifts, odd_multipliers(len(shifts))):
            hashes += words64[shift : shift + len(hashes)] * multiplier
        covered = 1
        while covered < self._reach:
            step = min(covered, self._reach - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def _anchors(self, hashes: np.ndarray) -> np.ndarray:
        hashes = mix64(hashes)
        return (
            (hashes >> 32) * self.post.addresses >> 32 << 32 | hashes & 0xFFFFFFFF
        ).view(np.int64)

    def _candidates(
        self, texts: Texts, shared: pa.Table
    ) -> tuple[_Segments, list[_DuplicateSegments]]:
        """Return the distinct candidate segments and the duplicates that inherit their results, in propagation order.

        A frequent phrase anchors many different windows, which would skew its bucket. Those windows are sent
        individually instead, partitioned by their own hash.
        """
        records, buckets, _ = unpack_blocks(shared, ANCHOR)
        anchor_index = pd.Index(buckets.astype(np.int64) << 32 | records["anchor"])
        segments = self._segments(texts)
        distinct, dup_segments = self._distinct(
            texts, segments.take(anchor_index.get_indexer(segments.anchors) >= 0)
        )
        is_hot = (
            records["count"][anchor_index.get_indexer(distinct.anchors)] == _HOT_COUNT
        )
        starts = concat_ranges(distinct.starts[is_hot], distinct.windows[is_hot])
        window_hashes = self._anchors(
            hash_spans(texts.data, starts, starts + self.length)
        )
        windows, dup_windows = self._distinct(
            texts, _Segments(starts, np.ones_like(starts), window_hashes)
        )
        return _Segments(*map(np.concatenate, zip(distinct.take(~is_hot), windows))), [
            dup_windows,
            dup_segments,
        ]

    def _distinct(
        self, texts: Texts, segments: _Segments
    ) -> tuple[_Segments, _DuplicateSegments]:
        codes, first_indices = _factorise_rows(self._symbols(texts, segments))
        originals = segments.starts[first_indices][codes]
        is_duplicate = originals != segments.starts
        return segments.take(first_indices), _DuplicateSegments(
            segments.take(is_duplicate), originals[is_duplicate]
        )

    def _symbols(self, texts: Texts, segments: _Segments) -> np.ndarray:
        """Encode each segment as an ``END``-padded row of its bytes plus one. Safe because UTF-8 has no byte 255."""
        width = self.length + self._reach
        rows = sliding_window_view(np.pad(texts.data + 1, (0, width)), width)[
            segments.starts
        ]
        rows *= np.arange(width) < (segments.windows + self.length - 1)[:, None]
        return rows


def _deduplicate_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's factorised code and the distinct segments, keeping the minimum document id of each."""
    codes, first_indices = _factorise_rows(segments["symbols"])
    distinct = segments.take(first_indices)
    min_doc_ids = segments["doc"][first_indices]
    np.minimum.at(min_doc_ids, codes, segments["doc"].copy())
    distinct["doc"] = min_doc_ids
    return codes, distinct


def _factorise_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each row of a byte matrix and the index of each code's first occurrence."""
    codes, _ = Texts(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).numbered()
    return codes, np.flatnonzero(mark_run_starts(np.maximum.accumulate(codes)))
