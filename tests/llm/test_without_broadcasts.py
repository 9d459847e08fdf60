"""Check that the fallback plans used when a corpus exceeds the broadcast limits return the same rows.

The credential in the test data is fake.
"""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import DataFrame

from freightmart import frames
from freightmart.llm.near_duplicates import drop_near_duplicates
from freightmart.llm.packing import pack_pieces
from freightmart.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from freightmart.llm.secret_scan import redact_secrets
from freightmart.llm.sharding import assign_shards
from freightmart.sources.scratch import materialise
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, make_text


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    """Build a corpus in which about a third of the texts are empty and a third are near-duplicates of one text."""

    def make_doc_text(doc_id: int) -> str:
        return (
            "",
            f"{make_text(0, 80)} ending{doc_id % 5}",
            f"{make_text(doc_id, 20)} password = notarealone",
        )[doc_id % 3]

    rows = [
        *((doc_id, make_doc_text(doc_id)) for doc_id in range(90)),
        *make_edge_case_rows(500),
        (9002, ""),
    ]
    return materialise(make_corpus_df(spark, rows, "copies", "degree"))


@pytest.fixture
def forbid_broadcasts(settings, monkeypatch):
    def disable_broadcasts() -> None:
        settings("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", -1)
        monkeypatch.setattr(frames, "HOT_KEYS", 2)

    return disable_broadcasts


def pack_by_characters(docs_df: DataFrame) -> DataFrame:
    return pack_pieces(docs_df.selectExpr("*", "length(text) AS length"))


@pytest.mark.parametrize(
    "operator",
    [
        drop_near_duplicates,
        remove_repeated_passages,
        redact_secrets,
        pack_by_characters,
        pytest.param(partial(assign_shards, max_bytes=4000), id="assign_shards"),
    ],
)
def test_results_match_with_broadcasts_disabled(docs, forbid_broadcasts, operator):
    expected = operator(docs).collect()
    forbid_broadcasts()
    actual = operator(docs).collect()
    assert actual[0].asDict().keys() == expected[0].asDict().keys()
    assert Counter(actual) == Counter(expected)


def test_empty_texts_do_not_cause_partition_skew(docs, forbid_broadcasts):
    def count_empty_texts_per_partition(df: DataFrame) -> list[int]:
        rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
        return sorted(Counter(row.task for row in rows if row.text == "").values())

    forbid_broadcasts()
    input_counts = count_empty_texts_per_partition(docs)
    assert len(input_counts) > 1
    assert count_empty_texts_per_partition(find_repeated_passages(docs)) == input_counts
