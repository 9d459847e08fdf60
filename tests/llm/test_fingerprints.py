import numpy as np
import pytest

from freightmart.llm.fingerprints import (
    FingerprintScheme,
    add_fingerprints,
    fingerprint_to_hex,
)
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    uses_python_udf,
    words,
)


def compute_similarities(spark, pairs, scheme=FingerprintScheme()) -> np.ndarray:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        scheme.fingerprint("one").alias("a"), scheme.fingerprint("other").alias("b")
    )
    return np.array(
        [
            similarity
            for (similarity,) in fingerprints_df.select(
                scheme.likeness("a", "b")
            ).collect()
        ]
    )


@pytest.mark.parametrize(
    "scheme", [FingerprintScheme(), FingerprintScheme(bins=512, bits=1)]
)
def test_similarity_is_unbiased_for_sparse_and_full_bins(spark, scheme):
    """Each pair has a Jaccard similarity of 0.5."""
    sizes, num_samples = (3, 30, 300, 1500), 40
    samples = [
        (words(seed, size * 4 // 3 + 4), size)
        for size in sizes
        for seed in range(num_samples)
    ]
    pairs = [
        (" ".join(tokens[: size + 4]), " ".join(tokens[-size - 4 :]))
        for tokens, size in samples
    ]
    similarities = compute_similarities(spark, pairs, scheme).reshape(
        len(sizes), num_samples
    )
    assert similarities.mean(axis=1) == pytest.approx(0.5, abs=0.025)
    assert (similarities.std(axis=1) < 0.06).all()


def test_similarity_is_one_for_equivalent_texts_and_low_for_unrelated_texts(spark):
    equivalent = [
        ("a b", "A\n B"),
        (None, ""),
        ("", " \t"),
        ("a b c d e f", "a b c d e f"),
    ]
    unrelated = [("", "a"), *((f"one{i}", f"other{i}") for i in range(100))]
    similarities = compute_similarities(spark, equivalent + unrelated)
    assert (similarities[: len(equivalent)] == 1).all()
    assert (0 <= similarities).all() and (similarities[len(equivalent) :] < 0.08).all()


def test_fingerprints_edge_case_rows_without_python_udf(spark):
    fingerprints_df = add_fingerprints(
        make_corpus_df(
            spark, make_edge_case_rows(), "fingerprint", "words", "bin", "slots"
        )
    )
    rows = fingerprints_df.select(
        "text", fingerprint_to_hex("fingerprint").alias("digits"), "words"
    ).collect()
    assert not uses_python_udf(fingerprints_df)
    assert [(len(row.digits), row.words) for row in rows] == [(256, "words")] * len(
        make_edge_case_rows()
    )
    assert len({row.digits for row in rows}) == len(
        {(row.text or "").strip() for row in rows}
    )
    assert add_fingerprints(make_corpus_df(spark, [])).collect() == []


def test_similarity_is_null_for_null_fingerprint(spark):
    similarity = FingerprintScheme().likeness("array(1L)", "CAST(NULL AS array<long>)")
    assert spark.range(1).select(similarity).first()[0] is None


def test_rejects_layout_not_aligned_to_64_bits():
    with pytest.raises(ValueError):
        FingerprintScheme(bins=100)
