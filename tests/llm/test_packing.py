import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from freightmart.llm import queries
from freightmart.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_best_fit,
    split_into_pieces,
    pack_pieces,
)
from freightmart.llm.tokenization import encode_texts
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, make_text


def pack_sequentially(
    lengths: list[int], limits: SequenceLimits
) -> list[tuple[int, int]]:
    free_capacity, placements = {}, []
    for piece, length in enumerate(lengths):
        demand = (length, 1, length**2)

        def compute_fit_cost(sequence_id: int) -> float:
            residual = [
                available - required
                for available, required in zip(free_capacity[sequence_id], demand)
            ]
            direction = residual if limits.rule == "residual_norm" else demand
            return sum(
                w * a * b / capacity**2
                for w, a, b, capacity in zip(
                    limits.weights, residual, direction, limits.capacities
                )
            )

        candidates = [
            sequence_id
            for sequence_id, available in free_capacity.items()
            if all(free >= required for free, required in zip(available, demand))
        ]
        sequence_id = min(candidates, key=compute_fit_cost, default=piece)
        available = free_capacity.get(sequence_id, limits.capacities)
        placements.append((sequence_id, limits.tokens - available[0]))
        free_capacity[sequence_id] = [
            free - required for free, required in zip(available, demand)
        ]
    return placements


def split_into_chunks(ids: list[int], size: int) -> list[tuple[int, list[int]]]:
    ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
    return [(max(end - size, 0), ids[max(end - size, 0) : end]) for end in ends]


def get_sequence_lengths(rows) -> list[list[int]]:
    """Return the piece lengths for each sequence, asserting that the pieces are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length or 0)
    return list(sequences.values())


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
@given(st.lists(st.integers(0, 40), max_size=60))
def test_best_fit_matches_brute_force(rule, lengths):
    limits = SequenceLimits(64, 4, 2048, (1.0, 0.5, 0.25), rule)
    assert list(
        zip(*pack_best_fit(np.array(lengths, np.int64), limits))
    ) == pack_sequentially(lengths, limits)


def test_exceeding_any_limit_starts_new_sequence():
    def assign_sequences(**limits) -> list[int]:
        return pack_best_fit(np.array([6, 5, 1, 1]), SequenceLimits(**limits))[
            0
        ].tolist()

    assert assign_sequences(tokens=13) == [0, 0, 0, 0]
    assert assign_sequences(tokens=12) == [0, 0, 0, 3]
    assert assign_sequences(tokens=13, documents=2) == [0, 0, 2, 2]
    assert assign_sequences(tokens=13, attention=37) == [0, 1, 0, 1]


def test_edge_case_rows_are_split_packed_and_assembled_without_loss(
    spark, codec, library_tokenizer
):
    rows = [
        *((seed, make_text(seed, seed)) for seed in range(40)),
        *make_edge_case_rows(5000),
    ]
    limits = SequenceLimits(tokens=64, documents=3, attention=2500)
    pieces_df = split_into_pieces(
        encode_texts(make_corpus_df(spark, rows, "piece", "total", "length"), codec),
        2,
        limits,
    )
    packed_df = pack_pieces(pieces_df, limits, pool_pieces=16)
    packed_rows = packed_df.collect()
    assert Counter(
        (row.doc_id, row.piece, row.start, bytes(row.ids)) for row in packed_rows
    ) == Counter(
        (doc_id, piece, start, np.array(ids, "<u4").tobytes())
        for doc_id, text in rows
        for piece, (start, ids) in enumerate(
            split_into_chunks([*library_tokenizer.encode(text or "").ids, 2], 50)
        )
    )
    assert all(
        sum(s) <= 64 and len(s) <= 3 and sum(n * n for n in s) <= 2500
        for s in get_sequence_lengths(packed_rows)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_pooled_packing_is_near_optimal_and_preserves_other_columns(spark):
    lengths = [*random.Random(0).choices(range(1, 700), k=4000), None, 5000]
    pieces_df = spark.createDataFrame(
        [(n, "a", "b", "c") for n in lengths],
        "length long, _number string, pool string, offset string",
    )
    packed_rows = pack_pieces(pieces_df, pool_pieces=1000).collect()
    sequences = get_sequence_lengths(packed_rows)
    assert (
        [5000] in sequences
        and {(row._number, row.pool) for row in packed_rows} == {("a", "b")}
        and len(packed_rows) == len(lengths)
    )
    assert len(sequences) - 1 <= 1.01 * sum(lengths[:-2]) / 1024


def test_empty_corpus_returns_no_pieces(spark, codec):
    assert (
        pack_pieces(
            split_into_pieces(encode_texts(make_corpus_df(spark, []), codec), 2)
        ).collect()
        == []
    )


def test_report_packs_all_tokens_with_near_optimal_sequence_count(
    spark, data_root, library_tokenizer
):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    packed_rows = queries.packed_pieces(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (doc["doc_id"], piece, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc in docs
        for piece, (start, ids) in enumerate(
            split_into_chunks([*library_tokenizer.encode(doc["text"]).ids, 2], 1024)
        )
    )
    token_counts = [sum(lengths) for lengths in get_sequence_lengths(packed_rows)]
    assert max(token_counts) <= 1024 and len(token_counts) <= 1.01 * math.ceil(
        sum(token_counts) / 1024
    )
