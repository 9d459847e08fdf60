"""Pack tokenised documents into training sequences using best-fit vector bin packing.

Only documents longer than a sequence are split (Ding et al., 2024). A sequence has three capacities: token count,
document count and intra-document attention cost (the sum of squared document lengths). Pieces are processed longest
first, and each is assigned to the best-fitting sequence that satisfies all three limits (Panigrahy et al., 2011).

Pieces are hash-partitioned into pools of bounded size. Each pool follows the corpus's length distribution and leaves
about one sequence underfilled, so efficiency is close to global packing. Only lengths are sent to the packing tasks.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.frames import aggregate, join_lookup
from freightmart.functions.binding import let
from freightmart.llm.corpus import unique_column_name
from freightmart.llm.tokenization import ID_BYTES
from freightmart.sources.scratch import materialise

PIECES_PER_POOL = 32_768


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacities and the heuristic used to select the best-fitting sequence.

    ``residual_norm`` minimises the norm of the remaining capacity, and ``dot_product`` maximises the dot product of the
    sequence's load and the piece's demand. Both normalise by capacity and apply ``weights``. ``attention`` defaults to
    the cost of a single document that fills the sequence.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self):
        if min(self.capacities) < 1 or self.rule not in (
            "residual_norm",
            "dot_product",
        ):
            raise ValueError(
                "Capacities must be positive, and the rule residual_norm or dot_product."
            )

    @property
    def capacities(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.capacities[2]))


def split_into_pieces(
    encoded_df: DataFrame, end_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Append ``end_id`` to each row's ``ids`` and split the result into the longest pieces that fit a sequence.

    Returns ``doc_id, piece, start, length, ids``. The first piece holds the remainder. Null or empty ids produce a
    single piece containing only ``end_id``.
    """
    max_length = limits.longest_piece
    start_expr = f"greatest(stop - {max_length}, 0L)"
    piece_expr = f"""named_struct('piece', i, 'start', {start_expr}, 'length', stop - {start_expr},
        'ids', substring(closed, int({ID_BYTES} * {start_expr} + 1), int({ID_BYTES} * (stop - {start_expr}))))"""
    pieces_expr = let(
        f"transform(sequence((total - 1) % {max_length} + 1, total, {max_length}), (stop, i) -> {piece_expr})",
        closed=f"concat(coalesce(ids, X''), X'{end_id.to_bytes(ID_BYTES, 'little').hex()}')",
        total=f"length(closed) div {ID_BYTES}",
    )
    return encoded_df.selectExpr("doc_id", f"inline({pieces_expr})")


def pack_pieces(
    pieces_df: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack rows contiguously by token ``length``, adding ``sequence_id`` and the ``offset`` within that sequence.

    Every row is assigned, including duplicates. A null length is treated as 0, and an oversized piece gets its own
    sequence. Ties go to the sequence created first. Sequence ids are unique but not consecutive.
    """
    id_col = unique_column_name(pieces_df, "number")
    placement_col = unique_column_name(pieces_df, "place")
    indexed_df = materialise(
        pieces_df.drop("sequence_id", "offset").withColumn(
            id_col, F.monotonically_increasing_id()
        )
    )
    packable_df = indexed_df.selectExpr(
        f"{id_col} AS number", "bigint(greatest(length, 0)) AS length"
    ).filter(f"length < {limits.longest_piece}")
    n_pools = max(math.ceil(packable_df.count() / pool_pieces), 1)
    pooled_df = packable_df.withColumn(
        "pool", F.expr(f"pmod(xxhash64(number), {n_pools})")
    ).repartition(n_pools, "pool")
    packed_df = pooled_df.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, limits),
        "number long, sequence_id long, offset long",
    )
    lookup_df = materialise(packed_df).selectExpr(
        f"number AS {id_col}", f"struct(sequence_id, offset) AS {placement_col}"
    )
    output_cols = {
        "sequence_id": F.coalesce(f"{placement_col}.sequence_id", id_col),
        "offset": F.expr(f"nvl({placement_col}.offset, 0)"),
    }
    return (
        join_lookup(indexed_df, lookup_df, [id_col], "left")
        .withColumns(output_cols)
        .drop(id_col, placement_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and ordered piece ``doc_ids`` and ``lengths``."""
    aggregations = {
        "pieces": "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    }
    return aggregate(packed_df, ["sequence_id"], aggregations).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def pack_best_fit(
    lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order. For each, return the index of its sequence's first piece and its token offset."""
    capacities = np.array(limits.capacities, np.float64)
    scale = np.array(limits.weights) / capacities**2
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
    remaining = np.empty((3, len(lengths)))
    first_pieces = []
    assignments = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    for piece_idx, demand in enumerate(demands):
        candidates = (remaining[0, : len(first_pieces)] >= demand[0]).nonzero()[0]
        residual = remaining.take(candidates, axis=1) - demand[:, None]
        costs = (
            scale @ (residual * residual)
            if limits.rule == "residual_norm"
            else (scale * demand) @ residual
        )
        costs[(residual[1] < 0) | (residual[2] < 0)] = np.inf
        if len(candidates) and costs[best := costs.argmin()] < np.inf:
            seq_idx = candidates[best]
        else:
            seq_idx = len(first_pieces)
            remaining[:, seq_idx] = capacities
            first_pieces.append(piece_idx)
        assignments[piece_idx], offsets[piece_idx] = (
            first_pieces[seq_idx],
            limits.tokens - remaining[0, seq_idx],
        )
        remaining[:, seq_idx] -= demand
    return assignments, offsets


def _pack_pool(pool: pa.Table, limits: SequenceLimits) -> pa.Table:
    pool = pool.sort_by([("length", "descending"), ("number", "ascending")])
    assignments, offsets = pack_best_fit(pool["length"].to_numpy(), limits)
    return pa.table(
        {
            "number": pool["number"],
            "sequence_id": pool["number"].take(assignments),
            "offset": offsets,
        }
    )
