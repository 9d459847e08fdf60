"""A trigram inverted index and regex-to-trigram query compilation (Cox, 2012).

The index is lower-cased, so it serves both case-sensitive and case-insensitive patterns. A query is only a prefilter:
it may produce false positives, but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _constants as codes
from re import _parser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.functions.literals import quote

# Hash collisions are harmless: they can only add false-positive candidates.
POSTING_KEY = "xxhash64(doc_id, text)"

_MAX_CHAR_CLASS_SIZE = 8
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean ``AND`` or ``OR`` over trigrams and nested queries."""

    operator: str
    terms: tuple["str | TrigramQuery", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def sql(self, column: str) -> str:
        """Render the query as a SQL predicate on ``column``, an array of trigrams."""
        terms = (
            (
                f"array_contains({column}, {quote(t)})"
                if isinstance(t, str)
                else t.sql(column)
            )
            for t in self.terms
        )
        return f"({f' {self.operator} '.join(terms)})"


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a query satisfied by every text matching the Java regex ``pattern``, or None if no trigrams are required.

    Also returns None for syntax that Python does not support or interprets differently from Java.
    """
    try:
        with warnings.catch_warnings(action="error"):
            return _analyse_sequence(_parser.parse(pattern.encode()))[1]
    except (re.error, FutureWarning):
        return None


def build_index(docs: DataFrame) -> DataFrame:
    """Build ``(trigram, document)`` postings from the distinct byte trigrams of each lower-cased text.

    Store the index sorted by trigram to reuse it across scans. If it is queried directly, the optimiser pushes the
    query's filter below the shuffle, so only the required posting lists are built.
    """
    lowercased = docs.selectExpr(
        f"{POSTING_KEY} AS document", "CAST(lower(text) AS BINARY) AS bytes"
    )
    with_positions = lowercased.selectExpr(
        "*",
        "explode_outer(if(length(bytes) < 3, NULL, sequence(1, length(bytes) - 2))) AS place",
    )
    postings = with_positions.selectExpr(
        "CAST(substring(bytes, place, 3) AS STRING) AS trigram", "document"
    )
    return postings.filter("place IS NOT NULL").distinct()


def find_candidates(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return ``(document, satisfied)`` for documents matching at least one query, with one Boolean per query.

    Posting lists are intersected by grouping on document, so frequent trigrams do not cause skew.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    hits = (
        index.filter(F.col("trigram").isin(trigrams))
        .groupBy("document")
        .agg(F.collect_set("trigram").alias("found"))
    )
    predicates = ", ".join(query.sql("found") for query in queries)
    return hits.selectExpr("document", f"array({predicates}) AS satisfied").filter(
        "array_contains(satisfied, true)"
    )


# Analysis of a subpattern: its exact match set (None if unknown or too large) and the trigram query it implies.
_RegexInfo = tuple[set[str] | None, TrigramQuery | None]


def _analyse_sequence(nodes: Iterable) -> _RegexInfo:
    required, exact_strings, is_exact = [], {""}, True
    for opcode, argument in nodes:
        suffixes, query = _analyse_node(opcode, argument)
        if (
            suffixes is not None
            and len(exact_strings) * len(suffixes) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in suffixes
            }
        else:
            required += [_query_from_strings(exact_strings), query]
            exact_strings, is_exact = suffixes or {""}, False
    return exact_strings if is_exact else None, _all_of(
        [*required, _query_from_strings(exact_strings)]
    )


def _analyse_node(opcode, argument) -> _RegexInfo:
    if opcode is codes.LITERAL:
        return _expand_char_class([(opcode, argument)]), None
    if opcode is codes.IN:
        if (codes.LITERAL, ord("[")) in argument:
            raise re.error("Java may read this as a nested class")
        return _expand_char_class(argument), None
    if opcode is codes.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode is codes.BRANCH:
        exact_strings, queries = zip(*map(_analyse_sequence, argument[1]))
        return None if None in exact_strings else set().union(*exact_strings), _any_of(
            queries
        )
    if opcode in (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        if min_repeats:
            exact_strings, query = _analyse_sequence(list(body) * min(min_repeats, 3))
            return exact_strings if max_repeats == min_repeats <= 3 else None, query
        exact_strings = _analyse_sequence(body)[0]
        return (
            exact_strings | {""} if exact_strings and max_repeats == 1 else None
        ), None
    return None, None


def _expand_char_class(members: Iterable) -> set[str] | None:
    """Expand a character class to lower-cased characters, or None if it is too large or not all printable ASCII."""
    chars = set()
    for opcode, argument in members:
        if opcode not in (codes.LITERAL, codes.RANGE):
            return None
        low, high = argument if opcode is codes.RANGE else (argument, argument)
        if low < ord(" ") or high > ord("~"):
            return None
        chars |= {chr(code_point).lower() for code_point in range(low, high + 1)}
    return chars if len(chars) <= _MAX_CHAR_CLASS_SIZE else None


def _query_from_strings(exact_strings: set[str]) -> TrigramQuery | None:
    return _any_of(
        [
            _all_of(text[i : i + 3] for i in range(len(text) - 2))
            for text in sorted(exact_strings)
        ]
    )


def _all_of(terms: Iterable[str | TrigramQuery | None]) -> TrigramQuery | None:
    return _combine_terms("AND", [term for term in terms if term is not None])


def _any_of(terms: Sequence[TrigramQuery | None]) -> TrigramQuery | None:
    return None if None in terms else _combine_terms("OR", terms)


def _combine_terms(
    operator: str, terms: Sequence[str | TrigramQuery]
) -> TrigramQuery | None:
    distinct = tuple(dict.fromkeys(terms))
    if len(distinct) == 1 and isinstance(distinct[0], TrigramQuery):
        return distinct[0]
    return TrigramQuery(operator, distinct) if distinct else None
