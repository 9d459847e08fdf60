"""Find and redact credentials using only built-in SQL functions.

Each rule's regex is converted to a trigram query. The index selects candidate documents, and the regex runs only on
those. A rule with no required trigrams, such as a bare hexadecimal key, scans every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.frames import join_lookup
from freightmart.functions.binding import let
from freightmart.functions.literals import quote
from freightmart.llm.corpus import unique_column_name
from freightmart.llm.expressions import between, prefix_scan, merge_spans
from freightmart.llm.trigrams import (
    POSTING_KEY,
    build_index,
    find_candidates,
    build_trigram_query,
)
from freightmart.sources.scratch import materialise


@dataclass(frozen=True)
class SecretRule:
    """A detection rule based on a Java regex, which must not match the empty string.

    A match is reported only if capture group ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of PEM keys, GitHub and Slack tokens, JSON web tokens and passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[\w.%+-]{1,64}:[^\s:@/]{3,128}@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` with zero-based, end-exclusive code point offsets.

    Each rule's matches are leftmost and non-overlapping, but matches from different rules may overlap. Matches are
    sorted by start offset, then by rule order. Null or empty texts have no matches. Pass a materialised trigram
    ``index`` of these documents to avoid rebuilding it.
    """
    queries = {
        rule: query for rule in rules if (query := build_trigram_query(rule.pattern))
    }
    join_key = unique_column_name(docs, "document")
    flags_col = unique_column_name(docs, "satisfied")
    if queries:
        candidates = find_candidates(
            build_index(docs) if index is None else index, list(queries.values())
        )
        keyed_docs = docs.withColumn(join_key, F.expr(POSTING_KEY))
        docs = join_lookup(
            keyed_docs,
            materialise(candidates).toDF(join_key, flags_col),
            [join_key],
            "left",
        )
    is_candidate = {
        rule: f"{flags_col}[{i}] <=> true" for i, rule in enumerate(queries)
    }
    matches_expr = ", ".join(
        f"if({is_candidate.get(rule, 'true')} AND text RLIKE {quote(rule.pattern)}, {_match_spans(rule, rank)}, array())"
        for rank, rule in enumerate(rules)
    )
    drop_rank = "s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.end)"
    secrets_expr = f"transform(sort_array(concat({matches_expr})), {drop_rank})"
    return docs.withColumn("secrets", F.expr(secrets_expr)).drop(join_key, flags_col)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each contiguous span of secrets with one ``placeholder``, preserving all rows and columns.

    Null texts and texts without secrets are unchanged.
    """
    backup_col = unique_column_name(docs, "secrets")
    segments_expr = between(
        "hidden", "size(characters)", "array_join(slice(characters, {}, {}), '')"
    )
    joined_expr = f"array_join({segments_expr}, {quote(placeholder)})"
    redacted_expr = let(
        joined_expr, characters="split(text, '')", hidden=merge_spans("secrets")
    )
    scanned_docs = find_secrets(docs.withColumnRenamed("secrets", backup_col), rules)
    redacted_docs = scanned_docs.withColumn(
        "text", F.expr(f"if(size(secrets) = 0, text, {redacted_expr})")
    )
    return redacted_docs.drop("secrets").toDF(*docs.columns)


def _match_spans(rule: SecretRule, rank: int) -> str:
    """Build a SQL expression for the rule's match spans. End offsets are cumulative sums of gap and match lengths."""
    pattern = quote(rule.pattern)
    span = f"named_struct('start', ends[i] - length(hit), 'rank', {rank}, 'end', ends[i], 'kind', {quote(rule.kind)})"
    return let(
        f"filter(transform(hits, (hit, i) -> {span}), (span, i) -> length(checked[i]) >= {rule.min_length})",
        hits=f"regexp_extract_all(text, {pattern}, 0)",
        checked=(
            f"regexp_extract_all(text, {pattern}, {rule.group})"
            if rule.group
            else "hits"
        ),
        gaps=f"split(text, {pattern})",
        steps="transform(hits, (hit, i) -> bigint(length(gaps[i]) + length(hit)))",
        ends=prefix_scan("{} + {}", "steps"),
    )
