"""Word shingle sets and their MinHash signatures."""

from typing import NamedTuple

import numpy as np

from freightmart.llm.arrays import (
    mark_run_starts,
    odd_multipliers,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
    mix64,
)
from freightmart.llm.texts import Texts, hash_spans


class ShingleSets(NamedTuple):
    """Sets of distinct 64-bit shingle hashes, each sorted ascending. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def as_bytes(self) -> Texts:
        return Texts(self.hashes.view(np.uint8), self.offsets * self.hashes.itemsize)


def build_shingle_sets(texts: Texts, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, or an empty set if it has no words.
    """
    words = texts.runs(texts.in_word())
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_hashes = hash_spans(texts.ascii_lower().data, words.starts, words.ends)
    word_hashes = np.insert(word_hashes, np.repeat(words.offsets[1:], padding), 0)

    window_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for i, multiplier in enumerate(odd_multipliers(width)):
        window_hashes += word_hashes[i : i + len(window_hashes)] * multiplier
    sizes = np.maximum(word_counts + padding - width + 1, 0)
    shingles = mix64(
        window_hashes[
            concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], sizes)
        ]
    )
    offsets = lengths_to_offsets(sizes)

    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = mark_run_starts(shingles)
    is_first[offsets[:-1][sizes > 0]] = True
    return ShingleSets(
        shingles[is_first],
        lengths_to_offsets(reduce_segments(np.add, is_first, offsets)),
    )


def compute_minhash_tokens(sets: ShingleSets, n_hashes: int) -> np.ndarray:
    """Return each set's MinHash signature using ``n_hashes`` hash functions. Empty sets get all zeros."""
    shingles = (sets.hashes | 1).astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(sets.offsets))
    signatures = np.zeros((len(sets.offsets) - 1, n_hashes), np.int32)
    permuted = np.empty_like(shingles)
    for i, multiplier in enumerate(odd_multipliers(n_hashes).astype(np.uint32)):
        np.multiply(shingles, multiplier, out=permuted)
        signatures[non_empty, i] = (
            np.minimum.reduceat(permuted, sets.offsets[non_empty]) >> 1
        )
    return signatures
