"""The toxic terms in these tests are synthetic words."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from freightmart.llm import queries
from freightmart.llm.arrays import lengths_to_offsets, concat_ranges
from freightmart.llm.recurrent import Pass, init_weights
from freightmart.llm.toxicity import (
    ToxicitySettings,
    Windows,
    drop_toxic,
    fit_network,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    make_text,
    make_texts,
    words,
)

SMALL_SETTINGS = ToxicitySettings(
    window_words=24, stride_words=18, steps=80, batch_documents=24
)


def make_toxic_text(seed: int, num_words: int) -> str:
    """Generate text with two toxic terms. Suffixes vary, so only character-level features can detect them."""
    tokens = words(seed, num_words)
    for index in random.Random(seed).sample(range(num_words), 2):
        tokens[index] = f"grobx{seed}{tokens[index]}"
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_toxic_text(seed, 40) if seed % 5 == 0 else make_text(seed, 40))
        for seed in range(200)
    ]
    labels = [
        *((seed, int(seed % 5 == 0)) for seed in range(200)),
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 1),
        (9003, 1),
    ]
    docs_df = make_corpus_df(spark, [*rows, *make_edge_case_rows(100)], "toxic", "size")
    return train_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int"), SMALL_SETTINGS
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = Pass(weights, inputs, mask, remember=True).gradients(d_logits)
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        baseline_logits = Pass(weights, inputs, mask).logits
        perturbation = 1e-7 * rng.normal(size=values.shape)
        values += perturbation
        assert (
            Pass(weights, inputs, mask).logits - baseline_logits
        ) @ d_logits == pytest.approx((gradient * perturbation).sum(), rel=1e-3)
        values -= perturbation


def test_logits_ignore_padding_but_depend_on_order():
    rng = np.random.default_rng(0)
    weights = init_weights(3, 4, rng)
    inputs = rng.normal(size=(6, 3, 1))
    full_mask = np.ones((4, 1), bool)
    assert Pass(weights, inputs, np.arange(6)[:, None] < 4).logits == pytest.approx(
        Pass(weights, inputs[:4], full_mask).logits
    )
    assert Pass(weights, inputs[3::-1], full_mask).logits != pytest.approx(
        Pass(weights, inputs[:4], full_mask).logits
    )


@given(st.lists(st.integers(0, 100), max_size=5))
def test_windows_cover_all_words_within_document_boundaries(word_counts):
    offsets = lengths_to_offsets(np.array(word_counts, np.int64))
    windows = Windows.over(offsets, SMALL_SETTINGS)
    for i in range(len(word_counts)):
        doc_slice = slice(*windows.offsets[i : i + 2])
        assert set(
            concat_ranges(windows.starts[doc_slice], windows.lengths[doc_slice])
        ) == set(range(*offsets[i : i + 2]))


def test_detects_unseen_toxic_terms_at_any_position(model):
    clean = [make_text(seed, 60) for seed in range(1000, 1050)]
    toxic = [
        *(make_toxic_text(seed, 60) for seed in range(2000, 2050)),
        f"{make_text(1, 30_000)} {make_toxic_text(3000, 10)}",
    ]
    scores = model.score(make_texts(clean + toxic)).field("score").to_numpy()
    assert (scores >= 0.5).tolist() == [False] * len(clean) + [True] * len(toxic)


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = make_corpus_df(
        spark,
        [(1, make_toxic_text(500, 30).upper()), *make_edge_case_rows()],
        "score",
        "_fields",
    )
    scored = score_toxicity(docs_df, model).collect()
    assert [row.score >= 0.5 for row in scored] == [
        row.doc_id == 1 for row in scored
    ] and len(scored) == docs_df.count()
    assert {row.score for row in scored if not (row.text or "").strip()} == {0}
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[1:]
    assert score_toxicity(make_corpus_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [False, False], [True, True]])
def test_score_is_constant_with_fewer_than_two_classes(labels):
    constant_model = fit_network(
        make_texts(make_text(seed, 9) for seed in range(len(labels))),
        np.array(labels, bool),
        SMALL_SETTINGS,
    )
    (score,) = set(
        constant_model.score(make_texts(["a", make_text(5, 99)]))
        .field("score")
        .to_pylist()
    )
    assert (score >= 0.5) == any(labels)


def test_training_on_empty_input_yields_empty_vocabulary(spark):
    untrained_model = train_toxicity(
        make_corpus_df(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert untrained_model.vocabulary.empty


def test_report_is_accurate_on_held_out_documents(spark, data_root):
    labels = pq.read_table(data_root / "sf0.01" / "labels.parquet").to_pydict()
    ground_truth = dict(zip(labels["doc_id"], labels["toxic"]))
    predictions = queries.toxicity_scores(spark, str(data_root / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and ground_truth.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall
