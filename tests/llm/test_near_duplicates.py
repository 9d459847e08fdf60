import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from freightmart.llm import queries, queries_sql
from freightmart.llm.chosen_path import (
    NUM_MINHASH_TOKENS,
    ChosenPathForest,
    find_candidate_groups,
)
from freightmart.llm.components import connected_components
from freightmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from freightmart.llm.shingles import compute_minhash_tokens, build_shingle_sets
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    make_text,
    make_texts,
    words,
)


def shingles(text: str | None) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
    )


def brute_force_near_duplicates(rows, threshold_percent: int) -> Counter:
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        for group in groups
    ]
    return Counter(
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )


def apply_random_edits(base_words: list[str], num_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    edited = list(base_words)
    for position in rng.sample(range(len(base_words)), num_edits):
        edited[position] = f"new{seed}x{position}"
    return " ".join(edited)


@given(
    st.lists(
        st.text("aAbÉé \t\n\x00\x1c", max_size=40)
        | st.text("ab", min_size=9, max_size=30),
        max_size=6,
    )
)
def test_shingle_set_sizes_and_overlaps_match_reference(texts):
    actual = build_shingle_sets(make_texts(texts), 5)
    hash_sets = [
        set(actual.hashes[start:end].tolist())
        for start, end in zip(actual.offsets, actual.offsets[1:])
    ]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(shingles(a) & shingles(b)) for a in texts for b in texts
    ]
    assert np.diff(actual.offsets).tolist() == [len(shingles(text)) for text in texts]


def test_minhash_match_rate_estimates_jaccard_similarity():
    texts = [
        " ".join(words(seed, 154)[shift : shift + 104])
        for seed in range(100)
        for shift in (0, 50)
    ]
    tokens = compute_minhash_tokens(build_shingle_sets(make_texts(texts), 5), 128)
    match_rates = (tokens[::2] == tokens[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(1 / 3, abs=0.015)
    assert match_rates.std() == pytest.approx((2 / 9 / 128) ** 0.5, rel=0.25)


def test_tree_count_increases_with_recall_and_depth():
    assert (
        ChosenPathForest(recall=0.9).trees
        < ChosenPathForest().trees
        < ChosenPathForest(max_depth=20).trees
    )
    assert ChosenPathForest(percent=100).trees == 1
    with pytest.raises(ValueError):
        ChosenPathForest(recall=1)


def test_groups_match_brute_force(spark):
    """Use tiny leaves and blocks so nodes branch, a dense cluster is split and its outliers are compared with every block."""
    cluster_base = words(1, 120)
    header = words(2, 30)
    chain = words(3, 400)
    texts = [apply_random_edits(cluster_base, 1 + seed % 3, seed) for seed in range(90)]
    texts += [" ".join(header + words(100 + seed, 40)) for seed in range(60)]
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 280, 7)]
    for seed in range(200, 240):
        # Sharing 85 of 100 shingles meets the threshold exactly; 84 falls below it.
        texts += [make_text(seed, 104), make_text(seed, 88 + seed % 2)]
    texts += [
        "Few words",
        "few\tWORDS ",
        "few words more",
        "É a b c d e",
        "é a b c d e",
        *[make_text(4, 30)] * 50,
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    forest = ChosenPathForest(
        percent=85, recall=0.9999, leaf_size=8, max_depth=3, task_size=50
    )
    groups_df = find_near_duplicates(
        make_corpus_df(spark, rows, "row_key", "tokens", "set_id", "kept"),
        forest,
        block_sets=16,
    )
    assert Counter(
        map(tuple, groups_df.drop("row_key").collect())
    ) == brute_force_near_duplicates(rows, 85)


def test_threshold_pairs_meet_target_recall_in_deep_trees(spark):
    """Half of every set is boilerplate, so its nodes stay large for many levels."""
    num_pairs, boilerplate = 1000, make_text(0, 54)
    texts = [
        f"{boilerplate} {make_text(seed, count)}"
        for seed in range(1, num_pairs + 1)
        for count in (50, 35)
    ]
    tokens = compute_minhash_tokens(
        build_shingle_sets(make_texts(texts), 5), NUM_MINHASH_TOKENS
    )
    sketches = [row.tobytes() for row in tokens.astype(np.uint8)]
    sets_df = spark.createDataFrame(
        pa.table(
            {"set_id": range(len(texts)), "tokens": list(tokens), "sketch": sketches}
        )
    )
    groups = defaultdict(set)
    for group_id, set_id in find_candidate_groups(
        sets_df, ChosenPathForest(percent=85, leaf_size=32)
    ).collect():
        groups[set_id].add(group_id)
    assert (
        sum(bool(groups[2 * i] & groups[2 * i + 1]) for i in range(num_pairs))
        >= ChosenPathForest().recall * num_pairs
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rows = [
        (5, make_text(1, 104)),
        (3, make_text(1, 84)),
        (4, make_text(2, 104)),
        (2, make_text(2, 83)),
        *make_edge_case_rows(100),
    ]
    docs_df = make_corpus_df(spark, rows, "_row_key", "kept", "copies")
    deduplicated_df = drop_near_duplicates(docs_df)
    duplicates = [
        (5, make_text(1, 104)),
        (9008, make_text(9008, 40)),
        (None, make_text(9008, 40)),
        (2**63 - 1, make_text(9011, 40)),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, "_row_key", "kept", "copies")
        for row in (Counter(rows) - Counter(duplicates)).elements()
    )


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicates(make_corpus_df(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((900, leaf) for leaf in range(100, 200)), (7, 7)]
    components = dict(
        connected_components(
            spark.createDataFrame(edges, "child long, parent long")
        ).collect()
    )
    assert components == {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 200), 900], 100),
    }


def test_report_matches_reference_sql(spark, data_root):
    conn = duckdb.connect()
    conn.read_parquet(str(data_root / "sf0.01" / "documents.parquet")).create_view(
        "documents"
    )
    actual = queries.near_duplicate_groups(spark, str(data_root / "sf0.01")).collect()
    assert sorted(map(tuple, actual)) == sorted(
        conn.sql(queries_sql.NEAR_DUPLICATE_GROUPS).fetchall()
    )
