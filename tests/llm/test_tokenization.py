import hashlib
import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightmart.llm import queries
from freightmart.llm.byte_pairs import MergeTable
from freightmart.llm.tokenization import BytePairCodec, decode_ids, encode_texts
from tests.llm.corpora import as_list, make_corpus_df, make_edge_case_rows, make_texts

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "S",
    " ",
    "  ",
    "\n",
    "\t",
    "\x85",
    " ",
    " ",
    "\x1c",
    "1",
    "²",
    "é",
    "!",
    "😀",
]
TEXTS = st.text() | st.lists(
    st.sampled_from(
        [*EDGE_CASE_FRAGMENTS, "<|endoftext|>", "<|", "endoftext|>", "a" * 30, "=" * 30]
    )
).map("".join)


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encoding_matches_library_tokenizer_and_round_trips(
    codec, library_tokenizer, texts
):
    encoded = codec.encode(make_texts(texts)).to_pylist()
    assert list(map(ids_of, encoded)) == [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(make_texts(encoded)).to_pylist() == texts


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decoding_arbitrary_ids_matches_library_tokenizer(
    codec, library_tokenizer, ids
):
    (decoded,) = codec.decode(make_texts([np.array(ids, "<u4").tobytes()])).to_pylist()
    assert decoded == library_tokenizer.decode(ids, skip_special_tokens=False)


def test_token_pair_is_compatible_iff_it_reencodes_to_itself(codec, library_tokenizer):
    left, right = np.random.default_rng(0).integers(0, 3000, (2, 5000))
    pair_texts = (
        library_tokenizer.id_to_token(a) + library_tokenizer.id_to_token(b)
        for a, b in zip(left, right)
    )
    encodings = (
        [token.id for token in library_tokenizer.model.tokenize(text)]
        for text in pair_texts
    )
    expected = [ids == [a, b] for ids, a, b in zip(encodings, left, right)]
    assert codec.table.are_compatible(left, right).tolist() == expected and not all(
        expected
    )


def test_exact_merge_runs_only_for_invalid_candidate_encodings(monkeypatch):
    a, b, c = b"abc"
    table = MergeTable(
        [*(bytes([byte]) for byte in range(256)), b"bc", b"ab"],
        np.array([(b, c, 256), (a, b, 257)]),
    )
    merged_indices = []
    original_merge = table.merge_exactly
    monkeypatch.setattr(
        table,
        "merge_exactly",
        lambda *args: (merged_indices.extend(args[1]), original_merge(*args)),
    )
    assert list(
        map(ids_of, as_list(table.encode(make_texts(["abab", "abc", "bca"]))))
    ) == [[257, 257], [a, 256], [256, a]]
    assert merged_indices == [1]


def test_repeated_characters_merge_left_to_right(codec, library_tokenizer):
    texts = [char * count for char, count in itertools.product("a0.-\n", range(1, 70))]
    assert list(map(ids_of, codec.encode(make_texts(texts)).to_pylist())) == [
        library_tokenizer.encode(t).ids for t in texts
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.named("word_bpe_49k.json")


def test_edge_case_rows_round_trip(spark, codec, library_tokenizer):
    actual = decode_ids(
        encode_texts(
            make_corpus_df(spark, make_edge_case_rows(), "ids", "decoded"), codec
        ),
        codec,
    ).collect()
    assert [(row.doc_id, row.decoded) for row in actual] == [
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    ]
    assert all(
        ids_of(row.ids) == library_tokenizer.encode(row.text or "").ids
        for row in actual
    )
    assert (
        decode_ids(spark.sql("SELECT CAST(NULL AS BINARY) AS ids"), codec)
        .first()
        .decoded
        == ""
    )
    assert encode_texts(make_corpus_df(spark, []), codec).collect() == []


def test_report_matches_library_tokenizer(spark, data_root, library_tokenizer):
    def build_expected_row(doc: dict) -> tuple:
        ids = np.array(
            library_tokenizer.encode(doc["text"], add_special_tokens=False).ids, "<u4"
        )
        return (
            doc["doc_id"],
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(doc["text"].encode()).hexdigest(),
        )

    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    assert sorted(
        map(tuple, queries.token_round_trip(spark, str(data_root / "sf0.01")).collect())
    ) == sorted(map(build_expected_row, docs))
