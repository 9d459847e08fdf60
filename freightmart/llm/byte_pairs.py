"""Vectorised byte-pair encoding (BPE) using speculative tokenisation and verification.

A token sequence is a valid BPE encoding if and only if every pair of adjacent tokens is one (Berglund and van der
Merwe, 2023). A cheap greedy longest-match tokenisation can therefore be proposed and then verified pair by pair.
Only words with an invalid pair fall back to the exact merge algorithm.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from freightmart.llm.arrays import offsets_to_segment_ids, concat_ranges
from freightmart.llm.texts import Texts

_NO_MERGE_RANK = np.iinfo(np.int32).max
_NO_TOKEN = -1
# Vectorised merging is quadratic in word length, so longer words are merged individually using a heap.
_LONG_WORD_BYTES = 48
_WORD_BATCH_BYTES = 1 << 20


class MergeTable:
    """A BPE vocabulary (token bytes by id) and its merge rules, as ``(left, right, merged)`` ids in priority order."""

    def __init__(self, tokens: Sequence[bytes], merges: np.ndarray):
        self.tokens = Texts.of(pa.array(tokens, pa.large_binary()))
        self._left, self._right, self._merged = (
            merges.astype(np.int64).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(self._left * len(tokens) + self._right)
        self._made_at = np.full(len(tokens), -1)
        self._made_at[self._merged] = ranks = np.arange(len(self._merged))
        max_part_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._merged] != ranks).any() or (
            max_part_ranks >= ranks
        ).any():
            raise ValueError(
                "Every token must come from one merge, which follows those of its parts."
            )
        byte_to_id = {
            token: token_id
            for token_id, token in reversed(list(enumerate(tokens)))
            if len(token) == 1
        }
        if len(byte_to_id) < 256:
            raise ValueError("The vocabulary must have a token for every byte.")
        self._byte_ids = np.array(
            [byte_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self._edges, self._token_at = self._build_trie(tokens)

    def encode(self, words: Texts) -> Texts:
        """Return each word's token ids as little-endian unsigned 32-bit integers. Words must be non-empty."""
        encoded = []
        for batch in words.chunks(_WORD_BATCH_BYTES):
            slots = self.propose(batch)
            positions = np.flatnonzero(slots != _NO_TOKEN)
            token_ids = slots[positions]
            word_ids = offsets_to_segment_ids(batch.offsets)[positions]
            pair_idx = np.flatnonzero(word_ids[:-1] == word_ids[1:])
            needs_fallback = slots[batch.offsets[:-1]] == _NO_TOKEN
            needs_fallback[
                word_ids[
                    pair_idx[
                        ~self.are_compatible(
                            token_ids[pair_idx], token_ids[pair_idx + 1]
                        )
                    ]
                ]
            ] = True
            self.merge_exactly(batch, np.flatnonzero(needs_fallback), slots)
            positions = np.flatnonzero(slots != _NO_TOKEN)
            token_ids = slots[positions].astype("<u4")
            encoded.append(
                Texts(
                    token_ids.view(np.uint8),
                    4 * np.searchsorted(positions, batch.offsets),
                ).to_arrow()
            )
        return Texts.of(pa.chunked_array(encoded, pa.large_binary()))

    def propose(self, words: Texts) -> np.ndarray:
        """Return one slot per byte, with each greedy longest-match token at its start offset. Skips long words."""
        slots = np.full(len(words.data), _NO_TOKEN, np.int32)
        is_short = words.lengths <= _LONG_WORD_BYTES
        starts = words.offsets[:-1][is_short]
        ends = words.offsets[1:][is_short]
        token_lengths = self.tokens.lengths
        while len(starts):
            match_starts = starts
            cursor = starts
            limit = ends
            state = np.zeros(len(starts), np.int64)
            while len(match_starts):
                state = self._edges.get_indexer(state << 8 | words.data[cursor]) + 1
                tokens = self._token_at[state]
                matched = np.flatnonzero(tokens != _NO_TOKEN)
                slots[match_starts[matched]] = tokens[matched]
                active = np.flatnonzero((state > 0) & (cursor + 1 < limit))
                match_starts = match_starts[active]
                cursor = cursor[active] + 1
                limit = limit[active]
                state = state[active]
            starts = starts + token_lengths[slots[starts]]
            starts, ends = starts[starts < ends], ends[starts < ends]
        return slots

    def are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair is the BPE encoding of its concatenated bytes.

        Undoes the merges that produced the two tokens in reverse order. A pair is invalid if the tokens at the boundary
        ever have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pair_idx):
            crosses_boundary = self._rank(left, right) < rank_limit
            is_compatible[pair_idx[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            active = np.flatnonzero(
                ~crosses_boundary & ((left_rank >= 0) | (right_rank >= 0))
            )
            pair_idx = pair_idx[active]
            left_rank = left_rank[active]
            right_rank = right_rank[active]
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left_rank], left[active])
            right = np.where(undo_left, right[active], self._left[right_rank])
        return is_compatible

    def merge_exactly(
        self, words: Texts, word_ids: np.ndarray, slots: np.ndarray
    ) -> None:
        """Run exact BPE on the selected words, writing tokens to each word's leading slots and clearing the rest."""
        starts = words.offsets[word_ids]
        lengths = words.lengths[word_ids]
        slots[concat_ranges(starts, lengths)] = _NO_TOKEN
        is_long = lengths > _LONG_WORD_BYTES
        self._merge_side_by_side(words.data, starts[~is_long], lengths[~is_long], slots)
        ranks = (
            dict(zip(self._pairs.tolist(), range(len(self._pairs))))
            if is_long.any()
            else {}
        )
        for start, length in zip(starts[is_long], lengths[is_long]):
            tokens = self._merge_by_heap(
                self._byte_ids[words.data[start : start + length]].tolist(), ranks
            )
            slots[start : start + len(tokens)] = tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merge_idx = self._pairs.get_indexer(
            (left.astype(np.int64) * len(self.tokens) + right).ravel()
        )
        return (merge_idx & _NO_MERGE_RANK).astype(np.int32).reshape(left.shape)

    def _merge_side_by_side(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        slots: np.ndarray,
    ) -> None:
        """Batch words into a matrix by token count, longest first, applying each row's best merge at every step."""
        max_length = lengths.max(initial=0)
        offsets = starts[:0]
        tokens = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_offsets = starts[lengths == width]
            new_tokens = self._byte_ids[data[new_offsets[:, None] + np.arange(width)]]
            new_ranks = np.pad(
                self._rank(new_tokens[:, :-1], new_tokens[:, 1:]),
                ((0, 0), (0, 1)),
                constant_values=_NO_MERGE_RANK,
            )
            offsets = np.append(offsets, new_offsets)
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack([ranks, new_ranks])

            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            is_done = best_ranks == _NO_MERGE_RANK
            slots[offsets[is_done, None] + np.arange(width)] = tokens[is_done]
            keep = ~is_done[:, None] & (np.arange(width) != merge_pos[:, None])
            offsets = offsets[~is_done]
            merge_pos = merge_pos[~is_done]
            best_ranks = best_ranks[~is_done]
            tokens = tokens[keep].reshape(len(merge_pos), width - 1)
            ranks = ranks[keep].reshape(len(merge_pos), width - 1)
            tokens[np.arange(len(merge_pos)), merge_pos] = self._merged[best_ranks]
            for pair_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                ranks[rows, pair_pos[rows]] = self._rank(
                    tokens[rows, pair_pos[rows]], tokens[rows, pair_pos[rows] + 1]
                )

    def _merge_by_heap(self, tokens: list[int], ranks: dict[int, int]) -> list[int]:
        num_tokens = len(tokens)
        vocab_size = len(self.tokens)
        prev_pos = list(range(-1, num_tokens))
        next_pos = list(range(1, num_tokens + 1))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == num_tokens or tokens[pos] == _NO_TOKEN:
                return None
            return ranks.get(tokens[pos] * vocab_size + tokens[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(num_tokens)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                removed_pos = next_pos[pos]
                tokens[pos], tokens[removed_pos] = int(self._merged[rank]), _NO_TOKEN
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for pair_pos in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(pair_pos)) is not None:
                        heapq.heappush(heap, (rank, pair_pos))
        return [token for token in tokens if token != _NO_TOKEN]

    def _build_trie(self, tokens: Sequence[bytes]) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of tokens that encode to themselves. Edge ``state << 8 | byte`` at index i leads to i + 1."""
        slots = np.empty(len(self.tokens.data), np.int32)
        self.merge_exactly(self.tokens, self._merged, slots)
        reachable = np.append(
            self._byte_ids,
            self._merged[slots[self.tokens.offsets[self._merged]] == self._merged],
        )
        edges, terminal_states = {}, []
        for token_id in reachable.tolist():
            state = 0
            for byte in tokens[token_id]:
                state = edges.setdefault(state << 8 | byte, len(edges) + 1)
            terminal_states.append(state)
        token_by_state = np.full(len(edges) + 1, _NO_TOKEN, np.int32)
        token_by_state[terminal_states] = reachable
        return pd.Index(list(edges)), token_by_state
