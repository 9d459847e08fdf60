"""Profile source files: payload keys, value parseability and name spelling variants."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from freightmart.feeds import Feed
from freightmart.frames import aggregate, join_lookup, union_all
from freightmart.functions.cells import number, utc_day
from freightmart.functions.literals import quote
from freightmart.functions.payload import cell, payload_map, parse_payload
from freightmart.functions.text import clean_name
from freightmart.sources.scratch import materialise

_NAME_KINDS = {"origin": "place", "destination": "place", "carrier": "carrier"}


def explode_payloads(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Explode each payload into one row per key, with its feed and ``text`` value."""
    return union_all(
        raw.selectExpr(
            f"{quote(feed.name)} AS feed",
            f"explode({payload_map()}) AS (field_key, text)",
        )
        for feed, raw in raw_tables.items()
    )


def profile_fields(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count how often each feed's payload keys are present, null, or parseable as a number or a date."""
    # Numbers and dates begin with a space, a sign, a point or a digit, all of which sort before the colon.
    parsed = explode_payloads(raw_tables).selectExpr(
        "feed",
        "field_key",
        "text",
        f"if(text < ':', {number('text')}, NULL) AS amount",
        f"if(text < ':', {utc_day('text')}, NULL) AS day",
    )
    return aggregate(
        parsed,
        ["feed", "field_key"],
        {
            "rows_present": "count(1)",
            "null_values": "count_if(text IS NULL)",
            "numbers": "count(amount)",
            "number_sum": "sum(amount)",
            "dates": "count(day)",
            "first_date": "min(day)",
            "last_date": "max(day)",
        },
    )


def detect_schema_drift(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Report each file's ADDED and DROPPED keys against a baseline of keys found in over half of its feed's files.

    A renamed column appears as one of each. Key lists are first deduplicated map-side within each file.
    """
    key_lists = union_all(
        raw.selectExpr(
            f"{quote(feed.name)} AS feed",
            "source_file",
            f"map_keys({payload_map()}) AS field_keys",
        )
        for feed, raw in raw_tables.items()
    )
    exploded = key_lists.distinct().selectExpr(
        "feed", "source_file", "explode_outer(field_keys) AS field_key"
    )
    file_keys = materialise(exploded.distinct())
    files = file_keys.select("feed", "source_file").distinct()
    actual = file_keys.filter("field_key IS NOT NULL")
    key_counts = aggregate(
        actual, ["feed", "field_key"], {"files_with_key": "count(1)"}
    )
    baseline = key_counts.join(
        aggregate(files, ["feed"], {"files": "count(1)"}), "feed"
    ).filter("2 * files_with_key > files")
    expected = join_lookup(
        files, materialise(baseline.select("feed", "field_key")), ["feed"]
    )
    signed_keys = actual.selectExpr("*", "1 AS vote").unionByName(
        expected.selectExpr("*", "-1 AS vote")
    )
    key_diff = aggregate(signed_keys, actual.columns, {"vote": "sum(vote)"})
    return key_diff.filter("vote <> 0").selectExpr(
        *actual.columns, "if(vote > 0, 'ADDED', 'DROPPED') AS change"
    )


def profile_name_variants(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """List each place or carrier spelling with its normalised name and the number of variants of that name."""

    def extract_names(feed: Feed, raw: DataFrame) -> DataFrame:
        name_fields = [
            (kind, feed.columns[column])
            for column, kind in _NAME_KINDS.items()
            if column in feed.columns
        ]
        kind_by_key = {key: kind for kind, field in name_fields for key in field.keys}
        name_structs = ", ".join(
            f"struct({quote(kind)} AS kind, {cell(key)} AS spelling)"
            for key, kind in kind_by_key.items()
        )
        return raw.selectExpr(parse_payload(kind_by_key)).selectExpr(
            f"inline(array({name_structs}))"
        )

    raw_names = union_all(extract_names(feed, raw) for feed, raw in raw_tables.items())
    spellings = aggregate(
        raw_names.filter("spelling IS NOT NULL"),
        ["kind", "spelling"],
        {"mentions": "count(1)"},
    )
    cleaned = spellings.selectExpr(
        "kind", "spelling", f"{clean_name('spelling')} AS clean_name", "mentions"
    )
    return cleaned.selectExpr(
        "*", "count(1) OVER (PARTITION BY kind, clean_name) AS variants"
    )
