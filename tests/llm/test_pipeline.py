"""End-to-end corpus pipeline test. The toxic text and the credential are synthetic."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import make_edge_case_rows, make_text
from tests.llm.test_toxicity import make_toxic_text


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, library_tokenizer
):
    labelled_texts = {
        seed: make_toxic_text(seed, 30) if seed % 4 == 0 else make_text(seed, 30)
        for seed in range(160)
    }
    injected_texts = {
        200: make_text(200, 700),
        201: make_text(200, 650) + " and an ending",
        202: f"[{make_text(200, 60)}]{make_text(202, 200)}",
        203: "the password = notarealone, you see",
    }
    rows = [
        *labelled_texts.items(),
        *injected_texts.items(),
        *make_edge_case_rows(3000),
    ]
    documents = [
        {"doc_id": doc_id, "text": text, "lang": None, "source": "test", "n_chars": 0}
        for doc_id, text in rows
    ]
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    pq.write_table(
        pa.Table.from_pylist(documents, pa.schema(column_types)),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "doc_id": list(labelled_texts),
                "toxic": [int(n % 4 == 0) for n in labelled_texts],
            }
        ),
        tmp_path / "labels.parquet",
    )

    token_ids_by_doc = defaultdict(list)
    for piece in sorted(
        corpus_pipeline.run(spark, str(tmp_path)).collect(),
        key=lambda piece: piece.start,
    ):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()

    expected = {doc_id: text for doc_id, text in labelled_texts.items() if doc_id % 4}
    expected |= {
        200: injected_texts[200],
        202: f"[]{make_text(202, 200)}",
        203: "the [REDACTED], you see",
    }
    expected |= {
        doc_id: text or ""
        for doc_id, text in make_edge_case_rows(3000)
        if doc_id not in (None, 9008, 2**63 - 1)
    }
    assert (
        token_ids_by_doc.pop(9008).count(2) == token_ids_by_doc.pop(None).count(2) == 2
    )
    assert {
        doc_id: library_tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected
