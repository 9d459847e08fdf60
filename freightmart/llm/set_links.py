"""Verify candidate edges against full shingle sets, for candidate groups of any size.

Each group is partitioned into blocks, and a task compares at most two blocks. Every block is first compared with
block 0. Members connected to the largest component of block 0 need no further comparison with each other, so a cluster
of near-duplicates resolves in linear time. Only the remaining outliers are compared with every block. The resulting
connected components match those of an all-pairs comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from freightmart.frames import aggregate, join_lookup, join_skewed_lookup
from freightmart.llm.arrays import label_components, numbered
from freightmart.llm.texts import Texts
from freightmart.sources.scratch import materialise

SETS_PER_BLOCK = 1024

_SHINGLES_PER_BLOCK = 500_000
_MAX_MATRIX_CELLS = 1 << 22
_COMPARISON_SCHEMA = (
    "group_id long, set_id long, root long, n_shingles long, is_stray boolean"
)


def verify_candidate_edges(
    members: DataFrame,
    full_sets: DataFrame,
    threshold_pct: int,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``(child, parent)`` edges that span the connected components of each group's similarity graph.

    Two sets are adjacent if their Jaccard similarity is at least ``threshold_pct`` percent. Both inputs must be
    materialised: ``members`` has ``group_id, set_id, n_shingles``, and ``full_sets`` has ``set_id, shingles``.
    """
    blocks_by_shingles = f"least(sum(n_shingles) / {_SHINGLES_PER_BLOCK}, count(*))"
    n_blocks_expr = (
        f"int(ceil(greatest(count(*) / {sets_per_block}, {blocks_by_shingles})))"
    )
    group_sizes = materialise(
        aggregate(members, ["group_id"], {"blocks": n_blocks_expr, "size": "count(*)"})
    )
    members = join_skewed_lookup(members, group_sizes, ["group_id"], "size")

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        grouped = tiles.join(full_sets, "set_id").groupBy("group_id", "block", "guests")
        return grouped.applyInArrow(
            lambda tile: _compare_tile(tile, threshold_pct), _COMPARISON_SCHEMA
        )

    def assign_tiles(
        df: DataFrame,
        block_expr: str,
        probe_block_expr: str,
        is_core_expr: str = "false",
    ) -> DataFrame:
        return df.selectExpr(
            "group_id",
            "set_id",
            f"{block_expr} AS block",
            f"{probe_block_expr} AS guests",
            f"{is_core_expr} AS is_core",
        )

    hash_block = "int(pmod(xxhash64(set_id), {0}))"
    all_blocks = "explode(sequence(0, {0} - 1))"
    block_expr = hash_block.format("blocks")
    replicate_core_expr = (
        f"explode(if({block_expr} = 0, sequence(0, blocks - 1), array({block_expr})))"
    )
    comparisons = materialise(
        compare_tiles(
            assign_tiles(members, replicate_core_expr, "0", f"{block_expr} = 0")
        )
    )

    outliers = join_lookup(
        comparisons.filter("is_stray"), group_sizes.filter("blocks > 1"), ["group_id"]
    )
    outliers = materialise(
        outliers.select("group_id", "set_id", "n_shingles", "blocks").distinct()
    )
    if not outliers.isEmpty():
        block_counts = materialise(
            aggregate(outliers, ["group_id"], {"stray_blocks": n_blocks_expr})
        )
        targets = assign_tiles(
            join_lookup(members, block_counts, ["group_id"]),
            block_expr,
            all_blocks.format("stray_blocks"),
        )
        probes = assign_tiles(
            join_lookup(outliers, block_counts, ["group_id"]),
            all_blocks.format("blocks"),
            hash_block.format("stray_blocks"),
        )
        comparisons = comparisons.unionByName(
            compare_tiles(targets.unionByName(probes))
        )
    return comparisons.filter("set_id != root").selectExpr(
        "set_id AS child", "root AS parent"
    )


def _compare_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Connect a tile's sets that meet the similarity threshold and label each with its component's minimum set id."""
    ids, first_rows = np.unique(tile["set_id"].to_numpy(), return_index=True)
    sets = Texts.of(tile["shingles"].take(first_rows))
    sizes = sets.lengths // 8
    intersections = _intersection_sizes(sets.data.view(np.int64), sizes)
    left, right = _find_similar_pairs(intersections, sizes, threshold_pct)
    root = label_components(len(ids), left, right)

    is_core = tile["is_core"].to_numpy()[first_rows]
    is_outlier = np.ones(len(ids), bool)
    if is_core.any():
        is_core_edge = is_core[left] & is_core[right]
        largest_component = np.bincount(
            label_components(len(ids), left[is_core_edge], right[is_core_edge])[is_core]
        ).argmax()
        is_outlier = root != root[largest_component]
    group_ids = tile["group_id"].take(first_rows)
    return pa.table(
        {
            "group_id": group_ids,
            "set_id": ids,
            "root": ids[root],
            "n_shingles": sizes,
            "is_stray": is_outlier,
        }
    )


def _find_similar_pairs(
    intersections: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that meet the Jaccard threshold, working row by row to avoid a second matrix."""
    neighbours = [
        np.flatnonzero(
            100.0 * overlap[:row]
            >= threshold_pct * (sizes[row] + sizes[:row] - overlap[:row])
        ).astype(np.int32)
        for row, overlap in enumerate(intersections)
    ]
    return np.repeat(
        np.arange(len(sizes), dtype=np.int32), list(map(len, neighbours))
    ), np.concatenate(neighbours)


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of sets. Only off-diagonal entries are valid.

    Multiplies the incidence matrix by its transpose, one batch of columns at a time.
    """
    shingle_ids, _ = numbered(shingles)
    is_shared = np.bincount(shingle_ids) > 1
    mask = is_shared[shingle_ids]
    rows = np.repeat(np.arange(len(sizes)), sizes)[mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[mask]]
    n_columns = int(is_shared.sum())
    batch_size = _MAX_MATRIX_CELLS // len(sizes)
    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    for start in range(0, n_columns, batch_size):
        incidence = np.zeros(
            (len(sizes), min(batch_size, n_columns - start)), np.float32
        )
        in_batch = (start <= columns) & (columns < start + batch_size)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        np.add(
            intersections, incidence @ incidence.T, out=intersections, casting="unsafe"
        )
    return intersections
