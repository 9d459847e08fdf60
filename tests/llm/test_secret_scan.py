"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from freightmart.llm import queries
from freightmart.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from freightmart.llm.trigrams import (
    TrigramQuery,
    build_index,
    find_candidates,
    build_trigram_query,
)
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, uses_python_udf

HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *(
        "password",
        "PASSWD",
        "Secret",
        "token",
        "api_key",
        "ApiKey",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
    ),
    *(
        "short",
        "longenough",
        "AKIA",
        "AKIAEXAMPLE00000",
        "AKIAEXAMPLE0000",
        HEX,
        HEX[1:],
        "token=secret=",
        "passwd=",
    ),
    "ghp_" + "x" * 36,
    "xoxb-0000000000",
    " eyJexample00.eyJexample00.example00",
    "db://user:example@host",
    "-----BEGIN RSA PRIVATE KEY-----\nAAAA\n-----END RSA PRIVATE KEY-----",
]


def brute_force_secret_spans(
    text: str | None, rules=DEFAULT_RULES
) -> list[tuple[str, int, int]]:
    matches = (
        (rule, match)
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
    )
    spans = [
        (rule.kind, *match.span())
        for rule, match in matches
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def holds(query: TrigramQuery | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.operator == "AND" else any)(
        holds(term, text) for term in query.terms
    )


ATOMS = st.sampled_from(
    ["a", "b", "C", "ab", "abc", "[ab]", "[a-c]", "[^a]", ".", "é", r"\d"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.lists(inner, min_size=2, max_size=3).map(lambda parts: f"({'|'.join(parts)})")
    | st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{2,}", "{4}"])).map(
        lambda p: f"(?:{p[0]}){p[1]}"
    ),
    max_leaves=8,
)


@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    query = build_trigram_query(pattern)
    assert query is None or holds(
        query, data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcC1é"))
    )


def test_builds_expected_trigram_queries():
    assert build_trigram_query("AKIA[A-Z0-9]+") == TrigramQuery("AND", ("aki", "kia"))
    query = build_trigram_query("api_?key")
    assert (
        holds(query, "APIKEY")
        and holds(query, "api_key")
        and not holds(query, "api key")
    )
    assert [
        rule.kind for rule in DEFAULT_RULES if build_trigram_query(rule.pattern) is None
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["abc|.", "(abc)?", r"\p{L}abc", "[x[yz]]abc", "[a-z&&[^b]]cde", "(?iu)secret"],
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) is None


def test_index_contains_all_trigrams_and_prunes_candidates(spark):
    docs_df = make_corpus_df(
        spark, [(1, "Abcabc"), (2, "abc bcd"), (3, "abcd"), (4, "ab"), (5, None)]
    )
    assert sorted(
        row.trigram
        for row in build_index(docs_df.filter("doc_id IN (1, 4, 5)")).collect()
    ) == ["abc", "bca", "cab"]
    assert (
        find_candidates(build_index(docs_df), [build_trigram_query("abcd")]).count()
        == 2
    )
    partial_index_df = build_index(docs_df.filter("doc_id != 3"))
    for index_df, expected in ((None, [3]), (partial_index_df, [])):
        secrets_df = find_secrets(docs_df, [SecretRule("letters", "abcd")], index_df)
        assert [row.doc_id for row in secrets_df.collect() if row.secrets] == expected


def test_spans_match_brute_force(spark):
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=12))) for doc_id in range(600)]
    rows += [(600, f"é {HEX}" * 5000), *make_edge_case_rows()]
    secrets_df = find_secrets(
        make_corpus_df(spark, rows, "secrets", "_document", "hits", "satisfied")
    )
    assert not uses_python_udf(secrets_df)
    assert Counter(
        (row.doc_id, row.text, *map(tuple, row.secrets)) for row in secrets_df.collect()
    ) == Counter((*row, *brute_force_secret_spans(row[1])) for row in rows)


def test_redacts_overlapping_secrets_and_preserves_other_text(spark):
    rows = [
        (1, f'😀 token = "{HEX}x" and é {HEX}'),
        (2, f"{HEX}AKIAEXAMPLE00000."),
        (3, "token = short"),
        *make_edge_case_rows(100),
    ]
    docs_df = make_corpus_df(spark, rows, "secrets", "hidden")
    expected = [(1, '😀 [REDACTED]" and é [REDACTED]'), (2, "[REDACTED]."), *rows[2:]]
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert Counter(map(tuple, redacted_df.collect())) == Counter(
        (*row, "secrets", "hidden") for row in expected
    )
    assert redact_secrets(make_corpus_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, data_root):
    def format_spans(spans) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(doc: dict) -> tuple:
        base_spans = brute_force_secret_spans(doc["text"], BASE_RULES)
        counts = [
            sum(kind == rule.kind for kind, _, _ in base_spans) for rule in BASE_RULES
        ]
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
            format_spans(brute_force_secret_spans(doc["text"])),
        )

    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    actual = queries.secret_spans(spark, str(data_root / "sf0.01")).collect()
    assert sorted(map(tuple, actual)) == sorted(map(build_expected_row, docs)) and any(
        row.spans for row in actual
    )
