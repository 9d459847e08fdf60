"""Batches of texts stored in a single byte buffer for vectorised processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from freightmart.llm.arrays import (
    sliding_int64_view,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in ascending order. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def chunks(self, max_bytes: int) -> Iterator["Texts"]:
        """Yield consecutive whole texts in chunks of at most ``max_bytes``. An oversized text gets its own chunk."""
        start = 0
        while start < len(self):
            byte_offset = self.offsets[start]
            end = max(
                start + 1,
                np.searchsorted(self.offsets, byte_offset + max_bytes, "right") - 1,
            )
            yield Texts(
                self.data[byte_offset : self.offsets[end]],
                self.offsets[start : end + 1] - byte_offset,
            )
            start = end

    def take(self, indices: np.ndarray | pa.Array) -> "Texts":
        return Texts.of(self.to_arrow().take(indices))

    def joined(self, offsets: np.ndarray) -> "Texts":
        """Concatenate the texts between each pair of consecutive ``offsets``."""
        return Texts(self.data, self.offsets[offsets])

    def ascii_lower(self) -> "Texts":
        is_upper = self.data - ord("A") < 26
        return Texts(self.data | is_upper.view(np.uint8) * 32, self.offsets)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
        return (self.data != ord(" ")) & (self.data - ord("\t") > 4)

    def cut(self, spans: Spans) -> "Texts":
        """Extract each span as a separate text."""
        boundaries = np.append(
            np.column_stack([spans.starts, spans.ends]), len(self.data)
        )
        return Texts(self.data, boundaries).take(np.arange(0, len(boundaries) - 1, 2))

    def numbered(self) -> tuple[np.ndarray, "Texts"]:
        """Dictionary-encode the texts, returning the indices and the distinct texts in order of first appearance."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), Texts.of(encoded.dictionary)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    int64_view = sliding_int64_view(data)
    lengths = ends - starts
    hashes = mix64(
        int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_spans] - 1) // 8
    block_offsets = concat_ranges(1, block_counts) * 8
    block_starts = np.repeat(starts[long_spans], block_counts) + block_offsets
    block_hashes = mix64(
        int64_view[block_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], block_counts) - block_starts, 8)
        ]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(block_hashes + block_offsets.view(np.uint64)),
        lengths_to_offsets(block_counts)[:-1],
    )
    return mix64(hashes)
