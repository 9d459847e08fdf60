"""Answer natural-language cost questions from the governed measures and the anomalies.

The question text only selects measures, dimensions, filters and a ranking; every value is aggregated from the
movements. A question with an unknown word or an unsupported form is rejected with the reason.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.feeds import FEEDS, SEA
from freightmart.functions.literals import is_in, quote
from freightmart.operators.anomalies import digest
from freightmart.operators.measures import DIMENSIONS, IN_SCOPE, slice_measures

QUESTION_COLUMNS = (
    *DIMENSIONS,
    *(
        "financial_period",
        "include_flag",
        "tonnes",
        "cost_gbp",
        "utilisation_pct",
        "utilisation_in_range",
    ),
)
UNDER_UTILISED_PCT = 60
# Included in a question's measures when it asks for a list of anomalies.
ANOMALY_MEASURE = "impact_score"

# Vocabulary patterns. Within each mapping, longer phrases must precede the phrases they contain.
_MEASURE_PATTERNS = {
    r"anomal(?:y|ies)|findings?": ANOMALY_MEASURE,
    r"(?:average |mean )?costs? per tonne": "cost_per_tonne",
    r"(?:average|mean) costs?(?: per load)?": "avg_cost_per_load",
    r"costs? per load": "cost_per_load",
    r"(?:average |mean )?utili[sz]ation(?: per load)?": "avg_utilisation_pct",
    r"costs?|spend|spent|pay|paying|paid": "total_cost_gbp",
    r"tonnes|tonnage|weight": "total_tonnes",
    r"(?:number of )?(?:loads|movements|trips)": "loads",
}
_DIMENSION_PATTERNS = {
    r"lanes?|routes?|where": "lane",
    r"carriers?|hauliers?": "carrier",
    r"providers?": "provider",
    r"customers?": "customer",
    r"regions?": "region",
    r"commodity|commodities": "commodity",
    r"(?:equipment|vehicles?)(?: types?)?": "equipment_type",
    r"trip types?": "trip_type",
    r"modes?|modality": "mode",
    r"feeds?": "feed",
    r"months?|monthly|periods?": "financial_period",
    r"years?|yearly|annual": "year",
}
_VALUE_PATTERNS = {
    r"uk road|domestic road": ("feed", "road_uk"),
    r"eu road|european road|cross-border road": ("feed", "road_eu"),
    r"rail": ("mode", "Rail"),
    r"road": ("mode", "Road"),
    r"sea": ("mode", "Sea"),
    r"cross-border|international": ("trip_type", "Cross-border"),
    r"domestic": ("trip_type", "Domestic"),
    r"coils?": ("commodity", "Coil"),
    r"slabs?": ("commodity", "Slab"),
    r"ore": ("commodity", "Ore"),
}
_FEEDS_BY_MODE = {"Rail": ["rail"], "Road": ["road_uk", "road_eu"], "Sea": ["sea"]}
_FEEDS_WITHOUT_COMMODITY = [
    feed.name for feed in (*FEEDS, SEA) if "commodity" not in feed.columns
]
_MONTH_NAMES = "january february march april may june july august september october november december".split()
_DESCENDING_BY_PATTERN = {
    r"highest|most|biggest|largest|top": True,
    r"lowest|least|fewest|smallest|bottom": False,
}
_PREPOSITIONS = frozenset("against by for in of on per to versus vs with".split())
_STOP_WORDS = _PREPOSITIONS | frozenset(
    "a all and are compare compared did do does each give had has have how is list logistics many me much our overall "
    "rank s show split the total was we were what which".split()
)
# Columns whose values a question can reference, and the cue words that can precede such a value.
_ENTITY_CUE_PATTERNS = {
    "carrier": "carriers?|hauliers?",
    "lane": "lanes?|routes?|from",
    "mode": "modes?",
}
_MONTH_PATTERN = rf"(?:{'|'.join(_MONTH_NAMES)}) \d{{4}}|\d{{4}}-\d\d"


class NamedEntity(NamedTuple):
    """A column value and its spelling in a question."""

    column: str
    value: str
    spelling: str


@dataclass(frozen=True)
class Question:
    """A parsed question. A ranking returns all rows unless ``top`` sets a limit."""

    text: str
    measures: tuple[str, ...]
    dimensions: tuple[str, ...]
    conditions: tuple[str, ...]
    latest_month: bool
    ranked_by: str | None
    descending: bool
    top: int | None

    @property
    def order(self) -> list[Column]:
        direction = F.desc_nulls_last if self.descending else F.asc_nulls_last
        measure_order = [direction(self.ranked_by)] if self.ranked_by else []
        return [*measure_order, *map(F.col, self.dimensions)]


class _QuestionScanner:
    """Tracks the unparsed text of a question. Consumed phrases are masked with NULs to preserve offsets."""

    def __init__(self, text: str, entities: Collection[NamedEntity]):
        self.text = text
        remaining, self.named = _extract_entities(text.lower(), entities)
        self.rest = " ".join(re.findall(r"[\w-]+(?:\.\d+)?|[→<>=\0]", remaining))

    def take(self, pattern: str) -> list[re.Match]:
        regex = re.compile(rf"(?<!\S)(?:{pattern})(?!\S)")
        matches, self.rest = list(regex.finditer(self.rest)), regex.sub(
            lambda match: "\0" * len(match[0]), self.rest
        )
        return matches

    def take_meanings[T](self, vocabulary: Mapping[str, T]) -> dict[int, T]:
        """Consume the vocabulary's phrases and return their mapped values, keyed and sorted by offset."""
        values = {
            match.start(): value
            for pattern, value in vocabulary.items()
            for match in self.take(pattern)
        }
        return dict(sorted(values.items()))

    def follows(self, pattern: str, position: int) -> bool:
        return bool(re.search(rf"\b(?:{pattern}) $", self.rest[:position]))

    def require_all_understood(self) -> None:
        """Reject unknown words, and dangling prepositions with no recognised phrase after them."""
        unknown = [
            word
            for word in self.rest.replace("\0", " ").split()
            if word not in _STOP_WORDS
        ]
        dangling = [
            f"{word} ..."
            for word in self.rest.rpartition("\0")[2].split()
            if word in ("with", "on", "by")
        ]
        self.refuse_if(
            unknown or dangling, f"not understood: {', '.join(unknown or dangling)}"
        )

    def refuse_if(self, condition: object, reason: str) -> None:
        if condition:
            raise ValueError(f"Cannot answer {self.text!r}; {reason}")


def find_entities(movements: DataFrame, texts: Sequence[str]) -> list[NamedEntity]:
    """Return the carriers, lanes and modes in ``movements`` that any question mentions, ignoring case."""
    map_args = ", ".join(
        f"{quote(column)}, {column}" for column in _ENTITY_CUE_PATTERNS
    )
    values = (
        movements.selectExpr(f"explode(map({map_args})) AS (name, value)")
        .filter("value <> ''")
        .distinct()
    )
    spellings = "transform(array('→', '->', 'to'), arrow -> replace(lower(value), ' → ', ' ' || arrow || ' '))"
    candidates = values.selectExpr(
        "*", f"explode(array_distinct({spellings})) AS spelling"
    )
    return [
        NamedEntity(*row)
        for row in candidates.filter(
            F.lit("\n".join(texts).lower()).contains(F.col("spelling"))
        ).collect()
    ]


def parse_question(text: str, entities: Collection[NamedEntity] = ()) -> Question:
    """Parse a question into measures, dimensions, filters and a ranking, or raise ``ValueError`` with the reason."""
    scanner = _QuestionScanner(text, entities)
    conditions = _extract_utilisation_filters(scanner)
    latest_month = bool(scanner.take(r"(?:last|latest) month"))
    period_filters = _extract_period_filters(scanner)
    limits = scanner.take(r"(?:(?<=top )|(?<=bottom ))\d{1,9}|\d{1,3}")
    filters = _extract_dimension_values(scanner)
    measures = scanner.take_meanings(_MEASURE_PATTERNS)
    directions = scanner.take_meanings(_DESCENDING_BY_PATTERN)
    group_keys = scanner.take_meanings(_DIMENSION_PATTERNS)
    scanner.require_all_understood()

    scanner.refuse_if(
        not measures,
        "it names no measure, such as cost, cost per tonne, tonnage, loads or utilisation",
    )
    scanner.refuse_if(
        any(scanner.follows("how many", pos) for pos in group_keys),
        "only loads and tonnes can be counted",
    )
    time_filter_count = (
        latest_month
        + len(period_filters)
        + ("year" in filters)
        + ("financial_period" in filters)
    )
    scanner.refuse_if(time_filter_count > 1, "it names the time in more than one way")
    scanner.refuse_if(
        len(set(directions.values())) > 1, "it asks for both ends of a ranking"
    )
    scanner.refuse_if(
        len(limits) > bool(directions), "a number must be the length of one ranking"
    )
    compared_columns = [column for column, values in filters.items() if len(values) > 1]
    if ANOMALY_MEASURE in measures.values():
        is_aggregate = (
            len(measures) > 1
            or group_keys
            or compared_columns
            or re.search("many|much|total", scanner.rest)
        )
        scanner.refuse_if(
            is_aggregate or not all(directions.values()),
            "anomalies are only listed, the greatest first",
        )
        dimensions = ["rule_id", "feed", "carrier", "lane"]
    else:
        limit_precedes_measure = any(limit.end() + 1 in measures for limit in limits)
        is_ambiguous = directions and (
            len(set(group_keys.values())) != 1 or limit_precedes_measure
        )
        scanner.refuse_if(
            is_ambiguous,
            "it must say what to rank, one thing such as lanes or carriers",
        )
        dimensions = ["financial_period"] * latest_month + [
            *group_keys.values(),
            *compared_columns,
        ]

    # When queried with a feed that has commodities, a feed without them skips that filter and shows a null commodity.
    exempt_feeds = _get_feeds_without_commodity(scanner, filters)
    exemptions = {"commodity": f" OR {is_in('feed', exempt_feeds)}"}
    conditions += [
        f"({is_in(column, values)}{exemptions.get(column, '')})"
        for column, values in filters.items()
    ]
    return Question(
        text,
        measures=tuple(dict.fromkeys(measures.values())),
        dimensions=tuple(
            dict.fromkeys(dimensions + ["commodity"] * bool(exempt_feeds))
        ),
        conditions=(*conditions, *period_filters),
        latest_month=latest_month,
        ranked_by=(
            _resolve_ranking_measure(scanner, measures, max(directions))
            if directions
            else None
        ),
        descending=all(directions.values()),
        top=int(limits[0][0]) if limits else None,
    )


def answer_question(
    movements: DataFrame, question: Question, findings: DataFrame | None = None
) -> DataFrame:
    """Aggregate the in-scope movements as the question specifies, or list the matching anomaly ``findings``.

    "Last month" means the latest period in the in-scope movements.
    """
    conditions = list(question.conditions)
    if question.latest_month:
        (latest_period,) = (
            movements.filter(IN_SCOPE).selectExpr("max(financial_period)").first()
        )
        conditions.append(f"financial_period = {quote(latest_period or '')}")
    year = F.expr("left(financial_period, 4)")
    if ANOMALY_MEASURE in question.measures:
        return digest(
            findings.withColumn("year", year).filter(
                " AND ".join(["true", *conditions])
            ),
            question.top,
        )
    predicate = " AND ".join([IN_SCOPE, *conditions])
    aggregated = slice_measures(
        movements.withColumn("year", year),
        question.measures,
        question.dimensions,
        predicate,
    )
    ranked = aggregated.orderBy(*question.order) if question.ranked_by else aggregated
    return ranked if question.top is None else ranked.limit(question.top)


def unpivot_answer(answer: DataFrame, question: Question) -> DataFrame:
    """Unpivot an answer to one row per measure value, so answers to different questions share a schema."""
    labels = ", ".join(
        f"concat('{name}=', coalesce({name}, '(none)'))" for name in question.dimensions
    )
    subject = f"concat_ws('; ', {labels})" if labels else "'all'"
    map_args = ", ".join(f"{quote(name)}, double({name})" for name in question.measures)
    return answer.selectExpr(
        f"{quote(question.text)} AS question",
        f"{subject} AS subject",
        f"explode(map({map_args})) AS (measure, value)",
    )


def _extract_entities(
    text: str, entities: Collection[NamedEntity]
) -> tuple[str, list[tuple[str, str]]]:
    """Mask entity mentions, longest first, and return the masked text and the matched (column, value) pairs.

    An entity must follow a cue word, such as a preposition. One that is also a vocabulary word needs an explicit
    cue, such as "carrier".
    """
    matched = []
    for entity in sorted(entities, key=lambda entity: (-len(entity.spelling), entity)):
        is_reserved = entity.spelling in _STOP_WORDS or re.fullmatch(
            "|".join(
                [*_VALUE_PATTERNS, *_DIMENSION_PATTERNS, *_MEASURE_PATTERNS, r"\d+"]
            ),
            entity.spelling,
        )
        cues = [
            _ENTITY_CUE_PATTERNS[entity.column],
            *["(?<=spend )with"] * (entity.column == "carrier"),
        ]
        cues += (
            []
            if is_reserved
            else [*_PREPOSITIONS, "and", "compare", "does", "did", "has"]
        )
        text, count = re.subn(
            rf"(?:\b(?:{'|'.join(cues)}) )+{re.escape(entity.spelling)}(?![\w-])",
            "\0",
            text,
        )
        matched += [(entity.column, entity.value)] * bool(count)
    return text, matched


def _extract_utilisation_filters(scanner: _QuestionScanner) -> list[str]:
    matches = scanner.take(
        r"(?:under|below) (\d+(?:\.\d+)?) (?:percent )?(?:utili[sz]ed|utili[sz]ation|full)"
    )
    thresholds = [match[1] for match in matches] + [
        UNDER_UTILISED_PCT for _ in scanner.take(r"under-?utili[sz]ed")
    ]
    return [
        f"utilisation_pct BETWEEN 0 AND 100 AND utilisation_pct < {threshold}"
        for threshold in thresholds
    ]


def _extract_period_filters(scanner: _QuestionScanner) -> list[str]:
    """Extract predicates for month or year ranges. A comparison of one month to another is not a range."""
    bound = rf"({_MONTH_PATTERN}|\d{{4}})"
    prefix = "from " if "compare" in scanner.rest else "(?:from )?"
    matches = scanner.take(f"{prefix}{bound} (?:to|until) {bound}") + scanner.take(
        f"between {bound} and {bound}"
    )
    return [
        f"financial_period BETWEEN '{_parse_period(match[1], '01')}' AND '{_parse_period(match[2], '12')}'"
        for match in matches
    ]


def _extract_dimension_values(scanner: _QuestionScanner) -> dict[str, list[str]]:
    """Extract filter values by column. If a feed is named, expand modes to their feeds so they can be compared."""
    months = [
        ("financial_period", _parse_period(match[0]))
        for match in scanner.take(_MONTH_PATTERN)
    ]
    years = [("year", match[0]) for match in scanner.take(r"\d{4}")]
    filters: dict[str, list[str]] = {}
    for column, value in dict.fromkeys(
        [
            *scanner.named,
            *months,
            *years,
            *scanner.take_meanings(_VALUE_PATTERNS).values(),
        ]
    ):
        filters.setdefault(column, []).append(value)
    if "feed" in filters:
        filters["feed"] += _get_feeds_for_modes(filters.pop("mode", ()))
    return filters


def _get_feeds_for_modes(modes: Collection[str]) -> list[str]:
    return [feed for mode in modes for feed in _FEEDS_BY_MODE.get(mode, ())]


def _get_feeds_without_commodity(
    scanner: _QuestionScanner, filters: Mapping[str, list[str]]
) -> list[str]:
    """Return the requested feeds that the commodity filter cannot apply to. Raise if that is all of them."""
    feeds = (
        set(filters.get("feed") or _get_feeds_for_modes(filters.get("mode", ())))
        if "commodity" in filters
        else set()
    )
    scanner.refuse_if(
        feeds and feeds.issubset(_FEEDS_WITHOUT_COMMODITY),
        "road feeds record no commodity",
    )
    return sorted(feeds.intersection(_FEEDS_WITHOUT_COMMODITY))


def _resolve_ranking_measure(
    scanner: _QuestionScanner, measures: Mapping[int, str], direction_pos: int
) -> str:
    """Return the measure to sort by.

    In order of precedence: the one after "by", the one directly after the ranking keyword, the nearest one before
    that keyword, then the first in the question.
    """
    after_by = [
        name for pos, name in measures.items() if scanner.follows("by|by total", pos)
    ]
    following = [
        name
        for pos, name in measures.items()
        if re.fullmatch(r"\0+ (total )?", scanner.rest[direction_pos:pos])
    ]
    preceding = [
        name for pos, name in reversed(measures.items()) if pos < direction_pos
    ]
    return [*after_by, *following, *preceding, *measures.values()][0]


def _parse_period(phrase: str, default_month: str = "") -> str:
    """Parse ``june 2025`` or ``2025-06`` into a ``yyyy-MM`` period; a bare year uses ``default_month``."""
    if " " in phrase:
        month, year = phrase.split()
        return f"{year}-{_MONTH_NAMES.index(month) + 1:02}"
    return phrase if "-" in phrase else f"{phrase}-{default_month}"
