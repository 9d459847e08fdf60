"""Near-duplicate document detection based on the Jaccard similarity of word shingles.

1. Scan the texts to compute the MinHash signature of each shingle set, then deduplicate identical sets.
2. Generate candidate groups with chosen-path trees (``chosen_path``).
3. Scan again to build the full shingle sets for candidates only, and verify the edges between them (``set_links``).
4. Compute connected components over the verified edges (``components``).

Shingles are stored as 64-bit hashes. Only verified edges are used, so the only errors are rare false negatives from
candidate generation.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.frames import aggregate, join_lookup, join_skewed_lookup
from freightmart.llm.arrays import list_array, struct_array
from freightmart.llm.chosen_path import (
    NUM_MINHASH_TOKENS,
    ChosenPathForest,
    find_candidate_groups,
)
from freightmart.llm.components import connected_components
from freightmart.llm.corpus import (
    ROW_KEY,
    apply_text_udf,
    unique_column_name,
    with_struct_fields,
)
from freightmart.llm.set_links import SETS_PER_BLOCK, verify_candidate_edges
from freightmart.llm.shingles import compute_minhash_tokens, build_shingle_sets
from freightmart.llm.texts import Texts
from freightmart.sources.scratch import keep_only_result, materialise

_CHUNK_BYTES = 512 * 1024
_SIGNATURE_SCHEMA = "n_shingles long, set_key binary, tokens array<int>, sketch binary"


@keep_only_result
def find_near_duplicates(
    docs_df: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    shingle_words: int = 5,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``forest.percent`` percent.
    The component id is the smallest document id in the connected component, and rows with that id are marked as kept.
    Null texts and texts without words are never linked. Rows that share an id are each evaluated on their own text.
    Null ids sort last.
    """
    signature_col = apply_text_udf(
        partial(_compute_signatures, width=shingle_words),
        _SIGNATURE_SCHEMA,
        _CHUNK_BYTES,
    )
    texts_df = docs_df.selectExpr("doc_id", f"{ROW_KEY} AS row_key", "text")
    signatures_df = materialise(
        with_struct_fields(texts_df, signature_col).drop("text")
    )
    first_aggs = {
        name: f"first({name})" for name in ("row_key", "n_shingles", "tokens", "sketch")
    }
    distinct_df = aggregate(
        signatures_df.filter("n_shingles > 0"),
        ["set_key"],
        {"first_doc": "min(doc_id)", "copies": "count(*)", **first_aggs},
    )
    sets_df = materialise(
        distinct_df.withColumn("set_id", F.monotonically_increasing_id())
    )

    candidates_df = materialise(
        find_candidate_groups(sets_df, forest).join(
            sets_df.select("set_id", "n_shingles", "row_key"), "set_id"
        )
    )
    candidate_texts_df = join_lookup(
        texts_df,
        materialise(candidates_df.select("row_key", "set_id").distinct()),
        ["row_key"],
    )
    shingles_col = apply_text_udf(
        partial(_serialise_shingle_sets, width=shingle_words), "binary", _CHUNK_BYTES
    )
    shingles_df = materialise(
        candidate_texts_df.select(
            "set_id", shingles_col.alias("shingles")
        ).dropDuplicates(["set_id"])
    )
    roots_df = connected_components(
        verify_candidate_edges(
            candidates_df.drop("row_key"), shingles_df, forest.percent, block_sets
        )
    )

    components_df = materialise(_assign_component_ids(sets_df, roots_df))
    metadata_df = signatures_df.drop("tokens", "sketch")
    labelled_df = join_skewed_lookup(
        metadata_df,
        components_df,
        ["set_key"],
        "copies",
        "left",
        can_match="n_shingles > 0",
    )
    component_expr = "coalesce(component_id, doc_id)"
    return labelled_df.selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_expr} AS component_id",
        f"doc_id <=> {component_expr} AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    shingle_words: int = 5,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving the input columns.

    Rows with the same id and words are deduplicated to a single row.
    """
    key_col = unique_column_name(docs_df, "row_key")
    keep_col = unique_column_name(docs_df, "kept")
    labelled_df = find_near_duplicates(docs_df, forest, shingle_words)
    # Rows without words get a null keep flag and are always retained. Their copies are counted to handle join skew.
    aggs = {keep_col: "max(kept) FILTER (WHERE n_shingles > 0)", "copies": "count(*)"}
    key_stats_df = aggregate(labelled_df, [f"row_key AS {key_col}"], aggs)
    duplicates_df = materialise(key_stats_df.filter(f"copies > 1 OR NOT {keep_col}"))
    flagged_df = join_skewed_lookup(
        docs_df.withColumn(key_col, F.expr(ROW_KEY)),
        duplicates_df,
        [key_col],
        "copies",
        "left",
    )
    deduplicated_df = flagged_df.filter(f"{keep_col} IS NULL")
    if not duplicates_df.filter(keep_col).isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter(keep_col).dropDuplicates([key_col])
        )
    return deduplicated_df.drop(key_col, keep_col)


def _assign_component_ids(sets_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return ``(set_key, copies, component_id)`` for sets whose component contains more than one row."""
    metadata_df = sets_df.select("set_id", "set_key", "first_doc", "copies")
    set_roots_df = join_lookup(
        metadata_df, roots_df.toDF("set_id", "root"), ["set_id"], "left"
    )
    set_roots_df = set_roots_df.withColumn("root", F.coalesce("root", "set_id"))
    components_df = aggregate(
        set_roots_df,
        ["root"],
        {"component_id": "min(first_doc)", "size": "sum(copies)"},
    )
    non_singleton_df = join_skewed_lookup(
        set_roots_df, materialise(components_df.filter("size > 1")), ["root"], "size"
    )
    return non_singleton_df.select("set_key", "copies", "component_id")


def _compute_signatures(texts: Texts, width: int) -> pa.StructArray:
    sets = build_shingle_sets(texts, width)
    tokens = compute_minhash_tokens(sets, NUM_MINHASH_TOKENS).ravel()
    token_offsets = np.arange(len(texts) + 1) * NUM_MINHASH_TOKENS
    set_keys = [
        hashlib.blake2b(hashes, digest_size=16).digest()
        for hashes in np.split(sets.hashes, sets.offsets[1:-1])
    ]
    return struct_array(
        n_shingles=np.diff(sets.offsets),
        set_key=pa.array(set_keys, pa.binary()),
        tokens=list_array(tokens, token_offsets),
        sketch=Texts(tokens.astype(np.uint8), token_offsets)
        .to_arrow()
        .cast(pa.binary()),
    )


def _serialise_shingle_sets(texts: Texts, width: int) -> pa.BinaryArray:
    return build_shingle_sets(texts, width).as_bytes().to_arrow().cast(pa.binary())
