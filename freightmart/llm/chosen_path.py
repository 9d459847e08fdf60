"""Candidate generation for a set similarity join using chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

Each tree node samples an average of 1 / threshold MinHash token positions and partitions its members by their values
at each one. Two sets at the similarity threshold are therefore expected to share one child at every level, while less
similar sets separate quickly. Splitting stops when a node is small enough for all-pairs comparison, or too dense for
further splits to shrink it. Independent trees are added until the target recall is reached.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightmart.frames import aggregate, join_lookup, union_all
from freightmart.llm.arrays import (
    mark_run_starts,
    label_components,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
)
from freightmart.llm.texts import Texts
from freightmart.sources.scratch import materialise

NUM_MINHASH_TOKENS = 128

_DENSITY_TOKENS = 48
_MEMBERS_PER_BATCH = 4096
_PROBABILITY_SCALE = 1_000_000


@dataclass(frozen=True)
class ChosenPathForest:
    """Forest parameters that find a pair of ``percent`` similarity with probability ``recall``, even at ``max_depth``.

    Misses are far rarer for more similar pairs and for pairs that reach a leaf earlier, as nearly all do.
    Nodes of up to ``leaf_size`` sets are compared exhaustively, and nodes of up to ``task_size`` fit in one task.
    """

    percent: int = 80
    recall: float = 0.995
    leaf_size: int = 256
    max_depth: int = 10
    task_size: int = 32_768

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.recall < 1
            and self.leaf_size > 1
            and self.max_depth > 0
        ):
            raise ValueError(
                "Needs a percent from 1 to 100, a recall between 0 and 1, leaves of two and some depth."
            )

    @property
    def branching(self) -> float:
        return 100 / self.percent

    @property
    def dense_from(self) -> float:
        """The mean similarity at or above which a node is too dense to split effectively."""
        return 0.75 * self.percent / 100

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching tokens for a candidate pair. Uses 1% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()), (1 - self.recall) / 100, "right"
            )
        )

    @property
    def trees(self) -> int:
        """The minimum number of trees for the target recall, from the branching process's extinction probability."""
        extra_prob, min_branches = math.modf(self.branching)
        match_counts = np.arange(NUM_MINHASH_TOKENS + 1)
        survival_probs = (match_counts >= self.least_agreement).astype(float)
        for _ in range(self.max_depth):
            miss_probs = 1 - survival_probs * match_counts / NUM_MINHASH_TOKENS
            survival_probs = 1 - miss_probs**min_branches * (
                1 - extra_prob + extra_prob * miss_probs
            )
        match_pmf = self._agreement_odds()
        for num_trees in range(1, 1000):
            if match_pmf @ (1 - survival_probs) ** num_trees <= 1 - self.recall:
                return num_trees
        raise ValueError(
            f"{NUM_MINHASH_TOKENS} tokens cannot reach this recall at so low a similarity."
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching tokens for a pair at the threshold."""
        p = self.percent / 100
        return np.array(
            [
                math.comb(NUM_MINHASH_TOKENS, k)
                * p**k
                * (1 - p) ** (NUM_MINHASH_TOKENS - k)
                for k in range(NUM_MINHASH_TOKENS + 1)
            ]
        )


def find_candidate_groups(sets_df: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return ``(group_id, set_id)`` rows in which similar sets share a group, without materialising pairs.

    ``sets_df`` must be materialised and contain ``set_id``, ``tokens`` (the MinHash array) and ``sketch`` (its low
    bytes). Nodes too large for one task are split with a shuffle; all others build their whole subtree in one task.
    """
    members_df = sets_df.selectExpr(
        "set_id", "tokens", f"explode(sequence(1L, {forest.trees}L)) AS node"
    )
    subtree_dfs, dense_dfs = [], []
    for depth in range(1, forest.max_depth + 1):
        members_df = _assign_child_nodes(members_df, forest.branching)
        large_nodes_df = materialise(
            members_df.groupBy("node")
            .count()
            .filter(f"count > {forest.task_size}")
            .select("node")
        )
        assignments_df = members_df.selectExpr("node", "set_id", f"{depth} AS depth")
        subtree_dfs.append(
            join_lookup(assignments_df, large_nodes_df, ["node"], "left_anti")
        )
        if large_nodes_df.isEmpty():
            break
        is_dense = (
            f"{_mean_similarity()} >= {forest.dense_from}"
            if depth < forest.max_depth
            else "true"
        )
        large_node_members_df = join_lookup(
            members_df, large_nodes_df, ["node"], "left_semi"
        )
        nodes_df = materialise(
            aggregate(
                large_node_members_df,
                ["node"],
                {"group_id": "min(set_id)", "is_dense": is_dense},
            )
        )
        dense_dfs.append(
            join_lookup(members_df, nodes_df.filter("is_dense"), ["node"]).select(
                "group_id", "set_id"
            )
        )
        members_df = materialise(
            join_lookup(
                members_df, nodes_df.filter("NOT is_dense"), ["node"], "left_semi"
            )
        )
        if members_df.isEmpty():
            break
    return union_all(
        [_search_subtrees(union_all(subtree_dfs), sets_df, forest), *dense_dfs]
    ).distinct()


def _assign_child_nodes(members_df: DataFrame, branching_factor: float) -> DataFrame:
    """Assign each member to one child node per token position sampled by its current node."""
    extra_prob, min_branches = math.modf(branching_factor)
    num_branches_expr = f"{int(min_branches)} + int(pmod(xxhash64(node), {_PROBABILITY_SCALE}) < {round(extra_prob * _PROBABILITY_SCALE)})"
    exploded_df = members_df.selectExpr(
        "*", f"explode(sequence(1, {num_branches_expr})) AS child"
    )
    token_expr = f"tokens[int(pmod(xxhash64(node, child), {NUM_MINHASH_TOKENS}))]"
    return exploded_df.selectExpr(
        "set_id", "tokens", f"xxhash64(node, child, {token_expr}) AS node"
    )


def _mean_similarity() -> str:
    """Build SQL that estimates a group's mean pairwise similarity from the bias of each token's lowest bit."""
    squared_biases = ", ".join(
        f"pow(2 * sum(tokens[{i}] & 1) / count(*) - 1, 2)"
        for i in range(_DENSITY_TOKENS)
    )
    return f"aggregate(array({squared_biases}), 0D, (total, square) -> total + square) / {_DENSITY_TOKENS}"


def _search_subtrees(
    members_df: DataFrame, sets_df: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    non_singleton_df = members_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY node) AS size"
    ).filter("size > 1")
    sketches_df = non_singleton_df.join(sets_df.select("set_id", "sketch"), "set_id")
    roots_df = aggregate(
        sketches_df,
        ["node", "depth"],
        {"members": "collect_list(struct(set_id, sketch))"},
    )
    return roots_df.mapInArrow(
        partial(_search_batches, forest=forest), "group_id long, set_id long"
    )


def _search_batches(
    batches: Iterator[pa.RecordBatch], forest: ChosenPathForest
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        chunk_offsets = run_offsets(
            mark_run_starts(lengths_to_offsets(sizes)[:-1] // _MEMBERS_PER_BATCH)
        )
        for chunk in map(slice, chunk_offsets[:-1], chunk_offsets[1:]):
            members = batch["members"][chunk].flatten()
            set_ids = members.field("set_id").to_numpy()
            sketches = Texts.of(members.field("sketch")).data.reshape(
                -1, NUM_MINHASH_TOKENS
            )
            node_ids, depths = (
                np.repeat(batch[name][chunk].to_numpy(), sizes[chunk])
                for name in ("node", "depth")
            )
            for group_idx, member_idx in _grow_subtrees(
                set_ids, sketches, node_ids.view(np.uint64), depths, forest
            ):
                yield pa.record_batch(
                    {"group_id": set_ids[group_idx], "set_id": set_ids[member_idx]}
                )


def _grow_subtrees(
    set_ids: np.ndarray,
    sketches: np.ndarray,
    node_ids: np.ndarray,
    root_depths: np.ndarray,
    forest: ChosenPathForest,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build subtrees breadth-first, yielding (group representative, member) arrays of indices into ``set_ids``.

    A group's representative is its member with the smallest id. Children are keyed by the token's low byte only, which
    splits nodes of this size well enough and loses no pairs.
    """
    extra_prob, min_branches = math.modf(forest.branching)
    members = np.arange(len(set_ids))
    min_matches = forest.least_agreement
    for level in itertools.count():
        order = np.lexsort((set_ids[members], node_ids))
        members = members[order]
        node_ids = node_ids[order]
        sizes = np.diff(run_offsets(mark_run_starts(node_ids)))
        in_leaf = np.repeat(sizes <= forest.leaf_size, sizes)
        labels = _cluster_within_leaves(
            sketches[members[in_leaf]], sizes[sizes <= forest.leaf_size], min_matches
        )
        is_grouped = np.bincount(labels)[labels] > 1
        yield members[in_leaf][labels[is_grouped]], members[in_leaf][is_grouped]
        if in_leaf.all():
            return

        members = members[~in_leaf]
        node_ids = node_ids[~in_leaf]
        sizes = sizes[sizes > forest.leaf_size]
        node_starts = lengths_to_offsets(sizes)[:-1]
        odd_fraction = (
            np.add.reduceat(sketches[members] & 1, node_starts, dtype=np.int32)
            / sizes[:, None]
        )
        is_dense = ((2 * odd_fraction - 1) ** 2).mean(axis=1) >= forest.dense_from
        is_terminal = np.repeat(is_dense, sizes) | (
            root_depths[members] + level >= forest.max_depth
        )
        yield np.repeat(members[node_starts], sizes)[is_terminal], members[is_terminal]

        num_branches = ~is_terminal * (
            int(min_branches)
            + (node_ids % _PROBABILITY_SCALE < extra_prob * _PROBABILITY_SCALE)
        )
        members = np.repeat(members, num_branches)
        branch_hashes = mix64(
            np.repeat(node_ids, num_branches)
            + concat_ranges(1, num_branches).view(np.uint64)
        )
        node_ids = mix64(
            branch_hashes + sketches[members, branch_hashes % NUM_MINHASH_TOKENS]
        )


def _cluster_within_leaves(
    sketches: np.ndarray, leaf_sizes: np.ndarray, min_matches: int
) -> np.ndarray:
    """Compare all sketch pairs in each contiguous leaf and label each sketch with its component's smallest index."""
    leaf_end = np.repeat(lengths_to_offsets(leaf_sizes)[1:], leaf_sizes)
    left = np.arange(len(sketches))
    pairs = [np.empty((2, 0), np.int64)]
    for offset in range(1, leaf_sizes.max(initial=0)):
        left = left[left + offset < leaf_end[left]]
        is_equal = sketches.take(left, axis=0) == sketches.take(left + offset, axis=0)
        matched = left[
            np.bitwise_count(is_equal.view(np.uint64)).sum(axis=1, dtype=np.uint8)
            >= min_matches
        ]
        pairs.append(np.stack([matched, matched + offset]))
    return label_components(len(sketches), *np.hstack(pairs))
