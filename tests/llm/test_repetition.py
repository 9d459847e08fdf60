import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from freightmart.llm import queries
from freightmart.llm.repetition import evaluate_repetition
from freightmart.llm.suffix_array import common_prefixes, build_suffix_array
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, make_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_repeated_ngram_positions(words: list[str], length: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(length)
    }


def reference_base_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    num_symbols, num_repeated = len(re.findall("[#*$%&|<>]", text or "")), len(
        find_repeated_ngram_positions(words, 5)
    )
    has_failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        has_failed,
    )


@given(st.lists(st.sampled_from([1, 2, 2**62]), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    symbols = [*symbols, 0]
    suffix_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp_lengths = [
        len(commonprefix([symbols[left:], symbols[right:]]))
        for left, right in zip(suffix_order, suffix_order[1:])
    ]
    assert build_suffix_array(np.array(symbols)).tolist() == suffix_order
    assert common_prefixes(np.array(symbols), np.array(suffix_order)).tolist() == [
        0,
        *lcp_lengths,
    ]


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "é#",
        "\n",
        " \n",
        "\r\n",
        "a b c d e f",
        "<b> c d",
        make_text(1, 9),
        make_text(2, 12),
    ]
    rows = [
        *(
            (doc_id, " ".join(rng.choices(fragments, k=doc_id % 14)))
            for doc_id in range(300)
        ),
        *make_edge_case_rows(),
    ]
    actual = evaluate_repetition(
        make_corpus_df(spark, rows, "kept", "N_WORDS", "_fields")
    ).collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    for row in actual:
        words = WORD_PATTERN.findall(row.text or "")
        metrics = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert metrics == reference_base_metrics(row.text)
        assert {
            position for span in row.repeated_spans for position in range(*span)
        } == find_repeated_ngram_positions(words, 10)
        assert row.repeated_chars == sum(
            len(words[position])
            for position in find_repeated_ngram_positions(words, 10)
        )
        assert not find_repeated_ngram_positions(
            words, row.longest_repeat + 1
        ) and bool(find_repeated_ngram_positions(words, row.longest_repeat)) == (
            row.longest_repeat > 0
        )


def test_each_rule_rejects_independently(spark):
    def make_repeated_text(num_repeated: int, num_filler: int) -> str:
        return f"{make_text(1, num_repeated)} {make_text(2, num_filler)} {make_text(1, num_repeated)}"

    texts = [
        make_text(1, 10),
        make_text(1, 9),
        make_repeated_text(5, 40),
        make_repeated_text(5, 39),
        make_repeated_text(50, 430),
        make_repeated_text(200, 5000),
        make_repeated_text(201, 5000),
    ]
    actual = evaluate_repetition(
        make_corpus_df(spark, enumerate([*texts, "again " * 200_000]))
    ).collect()
    assert [row.base_failed for row in actual] == [
        False,
        True,
        False,
        True,
        False,
        False,
        False,
        True,
    ]
    assert [row.kept for row in actual] == [
        True,
        False,
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    assert (actual[-1].longest_repeat, actual[-1].covered_fraction) == (199_999, 1)


def test_handles_empty_corpus_and_null_text(spark):
    assert evaluate_repetition(make_corpus_df(spark, [])).collect() == []
    assert [
        (row.n_words, row.kept)
        for row in evaluate_repetition(make_corpus_df(spark, [(1, None)])).collect()
    ] == [(0, False)]


def test_report_matches_reference(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    actual = queries.repetition_verdicts(spark, str(data_root / "sf0.001")).collect()
    assert sorted(row[:7] for row in actual) == sorted(
        (doc["doc_id"], *reference_base_metrics(doc["text"])) for doc in docs
    )
    assert all(
        row.kept for row in actual if not row.base_failed and not row.n_repeat_words
    )
