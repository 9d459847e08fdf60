import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from freightmart.llm import language, queries
from freightmart.llm.language import identify_language, train_language_models
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, make_text, make_texts

ORDER = 2
LABELLED_TEXTS = [
    *((make_text(seed, 50), "soft") for seed in range(5)),
    *(
        ("".join(random.Random(seed).choices("krtz ", k=200)), "hard")
        for seed in range(5)
    ),
    *[
        ("same", "twin_a"),
        ("same", "twin_b"),
        (None, "soft"),
        ("", "silent"),
        ("unlabelled", None),
    ],
]


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(
        spark.createDataFrame(LABELLED_TEXTS, "text string, lang string"), ORDER
    )


def reference_code_length(text: str, lang: str) -> float:
    def iter_byte_contexts(sample: str):
        padded = b"\xff" * ORDER + sample.encode()
        return (
            (padded[i], [padded[i - n : i] for n in range(ORDER, -1, -1)])
            for i in range(ORDER, len(padded))
        )

    tree, bits = defaultdict(Counter), 0
    for sample in (sample or "" for sample, label in LABELLED_TEXTS if label == lang):
        for byte, contexts in iter_byte_contexts(sample):
            for context in contexts:
                tree[context][byte] += 1
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for counts in (tree[context] for context in contexts if context in tree):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("portion_bytes", [7, 10_000])
def test_code_lengths_match_reference(models, monkeypatch, portion_bytes):
    monkeypatch.setattr(language, "_CHUNK_BYTES", portion_bytes)
    texts = [make_text(0, 50), "", make_text(77, 30), "krz ba 😀\x00 same", "q"]
    expected = [
        [
            reference_code_length(text, lang)
            for lang in ("hard", "soft", "twin_a", "twin_b")
        ]
        for text in texts
    ]
    assert models.code_lengths(make_texts(texts)) == pytest.approx(np.array(expected))


def test_handles_edge_cases_ties_and_texts_without_letters(spark, models):
    rows = [(1, "ztk rrt"), (2, "same"), (3, "12 + 34 😀"), *make_edge_case_rows()]
    predictions = identify_language(
        make_corpus_df(spark, rows, "score", "lang"), models
    ).collect()
    assert [(row.doc_id, row.text) for row in predictions] == rows
    assert [row.lang_pred for row in predictions[:6]] == [
        "hard",
        "twin_a",
        "und",
        "und",
        "und",
        "und",
    ]
    assert [row.score for row in predictions[1:4]] == pytest.approx(
        [0.5, 0, 0], abs=0.01
    )
    assert {row.lang_pred for row in predictions if row.doc_id in (9006, 9008)} == {
        "soft"
    }
    assert identify_language(make_corpus_df(spark, []), models).collect() == []


def test_size_limited_model_predicts_and_probabilities_sum_to_one(spark):
    small_models = train_language_models(
        spark.createDataFrame(LABELLED_TEXTS[:10], "text string, lang string"),
        ORDER,
        max_entries=200,
    )
    assert small_models.identify(make_texts([make_text(9, 9), "rkz tt"])).field(
        "lang_pred"
    ).to_pylist() == ["soft", "hard"]
    ngram_keys = int.from_bytes(b"ba\0") + np.arange(256)
    assert np.exp2(
        -small_models.trees["soft"].code_lengths(ngram_keys, ORDER)
    ).sum() == pytest.approx(1)


def test_empty_training_set_predicts_undetermined(spark):
    empty_models = train_language_models(make_corpus_df(spark, [], "lang"))
    assert (
        identify_language(make_corpus_df(spark, [(1, "word")]), empty_models)
        .first()
        .lang_pred
        == "und"
    )


def test_report_is_accurate_on_held_out_documents(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    labels = dict(zip(docs["doc_id"], docs["lang"]))
    predictions = queries.language_predictions(
        spark, str(data_root / "sf0.01")
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert len(predictions) == len(labels)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.95
    )
