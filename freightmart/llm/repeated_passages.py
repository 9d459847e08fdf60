"""Remove passages duplicated from earlier documents (Lee et al., 2022) by merging Burrows-Wheeler transforms (BWTs).

A BWT of the whole corpus is too large for one task, and merging all pairs of shards is quadratic in corpus size.
Instead, text is split into segments and partitioned by content so that identical substrings land in the same bucket.
Each bucket shards its segments by source and merges the shards' BWTs. Each longest common prefix (LCP) interval then
identifies the earliest document containing a repeated substring. Hashes are used only to partition segments and prune
those that cannot be duplicates, so collisions affect performance but not correctness.

    text blocks --anchors--> buckets --shared anchors--> blocks --segments--> buckets --verdicts--> blocks

Blocks and buckets have a fixed size, so their count scales with the corpus. Texts are shuffled once and the shuffle
output is read three times.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from freightmart.frames import aggregate, join_skewed_lookup
from freightmart.functions.binding import let
from freightmart.llm.corpus import TEXT_EXPR, limit_arrow_batch_size, unique_column_name
from freightmart.llm.expressions import between, merge_spans
from freightmart.llm.parcels import FAN_OUT, SHUFFLE_BLOCK_SCHEMA, ShuffleRouter
from freightmart.llm.passage_search import ANCHOR, VERDICT, PassageSearch
from freightmart.sources.scratch import materialise

PASSAGE_BYTES = 50
BLOCK_BYTES = 4 * 1024**2

_BYTES = f"CAST({TEXT_EXPR} AS BINARY)"
_TEXT_KEY = f"unhex(sha2({TEXT_EXPR}, 256))"
_PARTS = "text_key binary, first_doc long, copies long, offset long, part binary"
_FOUND = "text_key binary, first_doc long, copies long, spans array<struct<start: long, end: long>>"


def find_repeated_passages(
    docs: DataFrame, length: int = PASSAGE_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``repeated_spans`` (the maximal UTF-8 byte ranges to remove) and ``kept_bytes`` (the remaining bytes).

    A byte is removed if it is part of a ``length``-byte substring that also occurs in a document with a smaller id.
    Spans are zero-based and end-exclusive. Repeats within a document or between rows with the same id are retained.
    Rows with a null id are excluded from matching, so they keep all their bytes and do not affect other rows.
    """
    if length < 1:
        raise ValueError("length must be positive.")
    join_key = unique_column_name(docs, "text_key")
    match_col = unique_column_name(docs, "found")
    spans_df = materialise(_find_spans_by_text(docs, length, block_bytes))
    lookup_df = spans_df.selectExpr(
        f"text_key AS {join_key}", f"struct(first_doc, spans) AS {match_col}", "copies"
    )
    full_span_expr = (
        f"array(named_struct('start', 0L, 'end', bigint(length({_BYTES}))))"
    )
    spans_expr = f"""CASE WHEN doc_id > {match_col}.first_doc THEN {full_span_expr}
        WHEN doc_id = {match_col}.first_doc THEN {match_col}.spans ELSE array() END"""
    keyed_df = docs.withColumn(join_key, F.expr(_TEXT_KEY))
    return (
        join_skewed_lookup(
            keyed_df,
            lookup_df,
            [join_key],
            "copies",
            "left",
            can_match=_is_searchable(length),
        )
        .withColumn("repeated_spans", F.expr(spans_expr))
        .withColumn(
            "kept_bytes", F.expr(f"CAST({_remove_repeated_spans('{}')} AS BINARY)")
        )
        .drop(join_key, match_col)
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = PASSAGE_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove repeated passages from ``text``, preserving the input columns.

    Characters split by a span boundary are removed entirely, and documents with no remaining bytes are dropped. Text
    without repeats, including null or empty text, is unchanged.
    """
    wrapped_df = docs.select("doc_id", "text", F.struct("*").alias("original"))
    valid_utf8_expr = _remove_repeated_spans("btrim(make_valid_utf8({}), '\ufffd')")
    cleaned_text = F.expr(f"if(size(repeated_spans) = 0, text, {valid_utf8_expr})")
    retained_df = find_repeated_passages(wrapped_df, length, block_bytes).filter(
        "size(repeated_spans) = 0 OR length(kept_bytes) > 0"
    )
    return retained_df.select(
        F.col("original").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _is_searchable(length: int) -> str:
    return f"doc_id IS NOT NULL AND octet_length({TEXT_EXPR}) >= {length}"


def _remove_repeated_spans(template: str) -> str:
    """Build a SQL expression that applies ``template`` to each substring outside the repeated spans and joins them."""
    pieces_expr = between(
        "repeated_spans",
        "length(bytes)",
        template.format("CAST(substring(bytes, {}, {}) AS STRING)"),
    )
    return let(f"array_join({pieces_expr}, '')", bytes=_BYTES)


def _find_spans_by_text(docs: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """For each distinct text with duplicates or repeats, return its first document, copy count and repeated spans."""
    texts_df = docs.filter(_is_searchable(length)).selectExpr(
        f"{_TEXT_KEY} AS text_key", "bigint(doc_id) AS doc_id", f"{_BYTES} AS bytes"
    )
    n_blocks = math.ceil(
        (texts_df.selectExpr("sum(length(bytes))").first()[0] or 1) / block_bytes
    )
    router = ShuffleRouter(n_blocks, FAN_OUT)
    search = PassageSearch(length, router)
    limit_arrow_batch_size(docs.sparkSession)
    parts_df = texts_df.mapInArrow(
        partial(_deduplicate_and_split, step=max(block_bytes // 8, 1), length=length),
        _PARTS,
    )
    blocks = parts_df.withColumn(
        "block", F.expr(f"int(pmod(xxhash64(text_key, offset), {n_blocks}))")
    ).groupBy("block")

    def apply_per_group(groups: GroupedData, step: Callable) -> DataFrame:
        return groups.applyInArrow(
            lambda key, rows: step(key[0].as_py(), rows), SHUFFLE_BLOCK_SCHEMA
        )

    def cogroup_with_blocks(
        shuffle_df: DataFrame, step: Callable, schema: str
    ) -> DataFrame:
        return blocks.cogroup(shuffle_df.groupBy("address")).applyInArrow(
            lambda left, right: step(left, right), schema
        )

    anchors_df = router.deliver(apply_per_group(blocks, search.count_anchors), ANCHOR)
    shared_df = router.deliver(
        apply_per_group(anchors_df.groupBy("address"), search.find_shared_anchors),
        ANCHOR,
    )
    segments_df = router.deliver(
        cogroup_with_blocks(shared_df, search.send_segments, SHUFFLE_BLOCK_SCHEMA),
        search.segment,
    )
    verdicts_df = router.deliver(
        apply_per_group(segments_df.groupBy("address"), search.judge_segments), VERDICT
    )
    combined_df = shared_df.withColumn("is_verdict", F.lit(False)).unionByName(
        verdicts_df.withColumn("is_verdict", F.lit(True))
    )
    spans_df = cogroup_with_blocks(combined_df, search.collect_spans, _FOUND)
    spans_expr = merge_spans("sort_array(flatten(collect_list(spans)))")
    return aggregate(
        spans_df,
        ["text_key"],
        {"first_doc": "min(first_doc)", "copies": "max(copies)", "spans": spans_expr},
    )


def _deduplicate_and_split(
    batches: Iterator[pa.RecordBatch], step: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts per batch and split long ones into overlapping parts, with each window in exactly one part."""
    for batch in batches:
        rows = pa.table(
            {
                "text_key": batch["text_key"],
                "doc_id": batch["doc_id"],
                "row": np.arange(len(batch)),
            }
        )
        aggregations = [("doc_id", "min"), ("doc_id", "count"), ("row", "min")]
        distinct = rows.group_by("text_key", use_threads=False).aggregate(aggregations)
        texts = batch["bytes"].take(distinct["row_min"].combine_chunks()).to_pylist()
        splits = [
            (row, offset)
            for row, text in enumerate(texts)
            for offset in range(0, len(text) - length + 1, step)
        ]
        metadata = distinct.take([row for row, _ in splits])
        yield from pa.table(
            {
                "text_key": metadata["text_key"],
                "first_doc": metadata["doc_id_min"],
                "copies": metadata["doc_id_count"],
                "offset": [offset for _, offset in splits],
                "part": [
                    texts[row][offset : offset + step + length - 1]
                    for row, offset in splits
                ],
            }
        ).to_batches()
