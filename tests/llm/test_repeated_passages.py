import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from freightmart.llm import passage_search, queries, repeated_passages
from freightmart.llm.bwt import merge, build_bwt
from freightmart.llm.parcels import ShuffleRouter, unpack_blocks
from freightmart.llm.passage_search import VERDICT, PassageSearch
from freightmart.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, make_text

STRINGS = st.lists(
    st.text("ab", max_size=12).map(lambda text: text.encode() + b"\0"),
    min_size=1,
    max_size=4,
)


def brute_force_repeated_spans(rows, length: int) -> list[tuple]:
    """Return the document id, spans to remove and remaining bytes for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    results = []
    for doc_id, text in encoded:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[text[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def collect_repeated_spans(docs_df, *args) -> Counter:
    rows = find_repeated_passages(docs_df, *args).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.repeated_spans)), bytes(row.kept_bytes))
        for row in rows
    )


def collect_shuffled_segments(search: PassageSearch, texts: list[str]) -> pa.Table:
    """Return the shuffle blocks sent to the single bucket of ``search``, with one input block per text."""
    common_columns = {"text_key": [b""], "copies": [1], "offset": [0]}
    blocks = [
        pa.table(
            {
                **common_columns,
                "first_doc": [block_id],
                "block": [block_id],
                "part": [text.encode()],
            }
        )
        for block_id, text in enumerate(texts)
    ]
    anchors = pa.concat_tables(
        search.count_anchors(block_id, block) for block_id, block in enumerate(blocks)
    )
    shared_anchors = search.find_shared_anchors(0, anchors)
    addresses = shared_anchors["address"].to_numpy()
    return pa.concat_tables(
        search.send_segments(block, shared_anchors.filter(addresses == block_id))
        for block_id, block in enumerate(blocks)
    )


@given(
    st.lists(STRINGS.map(b"".join), min_size=1, max_size=4),
    st.sampled_from([1, 3, 13]),
    st.integers(1, 7),
)
def test_merged_bwt_matches_bwt_of_concatenated_shards(shards, rounds, stride):
    combined = b"".join(shards)
    suffixes = sorted(
        (combined[start : combined.index(0, start)], start)
        for start in range(len(combined))
    )
    symbols = [build_bwt(np.frombuffer(shard, np.uint8)).symbols for shard in shards]
    merged = merge(symbols, rounds, stride)
    lcp_lengths = [
        len(commonprefix([left[0], right[0]]))
        for left, right in zip(suffixes, suffixes[1:])
    ]
    assert merged.common_prefixes.tolist() == [
        0,
        *(min(length // stride, rounds) * stride for length in lcp_lengths),
    ]
    if rounds * stride > 12:
        assert merged.weave(symbols).tolist() == [
            combined[start - 1] for _, start in suffixes
        ]


def test_spans_match_brute_force(spark):
    """Use many small blocks, with passages of about 50 bytes, a frequent phrase, periodic text and exact duplicates."""
    rng, source = random.Random(0), make_text(1, 3000)
    texts = [
        f"{make_text(seed, 20)} {source[rng.randrange(2000) :][: rng.randint(35, 90)]}"
        for seed in range(2, 120)
    ]
    texts += [
        f"{make_text(seed, 6)} {source[5000:5060]} {make_text(seed + 1000, 3)}"
        for seed in range(200, 600)
    ]
    texts += [
        "ab" * 400,
        "ba" * 30,
        "a" * 49,
        "a" * 49,
        "a" * 50,
        "a" * 50,
        "😀" * 40,
        "x" + "😀" * 13,
        source,
        f"so {source}",
    ]
    texts += [*[make_text(700, 30)] * 40, make_text(701, 30) * 2]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(20_000)]
    docs_df = make_corpus_df(spark, rows, "bytes", "copies", "_found", "repeated_spans")
    assert collect_repeated_spans(docs_df, 50, 16_000) == Counter(
        brute_force_repeated_spans(rows, 50)
    )


@pytest.mark.parametrize("length", [6, 100])
def test_custom_window_lengths_with_binary_alphabet_and_multi_stage_shuffle(
    spark, monkeypatch, length
):
    monkeypatch.setattr(repeated_passages, "FAN_OUT", 2)
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab", k=length // 3)) for _ in range(9)]
    rows = [
        (rng.randrange(50), "".join(rng.choices(fragments, k=rng.randrange(12))))
        for _ in range(60)
    ]
    assert collect_repeated_spans(
        make_corpus_df(spark, rows), length, 20 * length
    ) == Counter(brute_force_repeated_spans(rows, length))


def test_shuffled_segment_count_scales_linearly_with_passage_frequency():
    search = PassageSearch(50, ShuffleRouter(1))
    texts = [f"{make_text(seed, 20)} {make_text(0, 60)}" for seed in range(1, 401)]
    small_count, large_count = (
        len(
            unpack_blocks(
                collect_shuffled_segments(search, texts[:num_docs]), search.segment
            )[0]
        )
        for num_docs in (100, 400)
    )
    assert large_count < 4.4 * small_count


def test_only_segments_that_may_share_a_window_are_merged(monkeypatch):
    """All texts share 45 bytes, and therefore often an anchor, but only the last repeats a full window."""
    merged_segment_counts = []

    def spy_merge(shards, *args):
        merged_segment_counts.extend(np.count_nonzero(shard == 0) for shard in shards)
        return merge(shards, *args)

    monkeypatch.setattr(passage_search, "merge", spy_merge)
    search = PassageSearch(50, ShuffleRouter(1))
    phrase = "forty-five bytes that each of these texts has"
    noise = [hashlib.sha256(bytes([seed])).hexdigest() for seed in range(40)]
    texts = [
        f"{digest}{chr(48 + seed)}{phrase}{chr(48 + seed)}{digest[::-1]}"
        for seed, digest in enumerate(noise)
    ]
    shuffle_blocks = collect_shuffled_segments(search, [*texts, texts[0][62:112]])
    verdicts, _, block_ids = unpack_blocks(
        search.judge_segments(0, shuffle_blocks), VERDICT
    )
    assert (block_ids.tolist(), verdicts.tolist()) == ([40], [(0, 1)])
    assert len(unpack_blocks(shuffle_blocks, search.segment)[0]) > 20
    assert sum(merged_segment_counts) == 2


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = "the same sixty letters that both documents have in common ..."
    rows = [
        (1, f"é{passage}é"),
        (2, f"before ũ{passage}ü after"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "�"),
    ]
    docs_df = make_corpus_df(spark, rows, "kept_bytes", "original")
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [rows[0], (2, "before  after"), *rows[3:]]
    assert sorted(map(tuple, cleaned_df.collect())) == [
        (*row, "kept_bytes", "original") for row in expected
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert not collect_repeated_spans(make_corpus_df(spark, []))


def test_report_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, spans, kept_bytes), text in zip(
            brute_force_repeated_spans(zip(docs["doc_id"], docs["text"]), 50),
            docs["text"],
        )
    ]
    assert sorted(
        map(
            tuple,
            queries.repeated_passage_removal(
                spark, str(data_root / "sf0.001")
            ).collect(),
        )
    ) == sorted(expected)
