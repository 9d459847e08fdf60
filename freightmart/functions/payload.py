"""Parsing and serialisation of ``payload_json``, the flat JSON object that holds one spreadsheet row."""

from collections.abc import Iterable

from freightmart.functions.literals import quote

# from_json ignores trailing content after the first value. There is none if the first closing brace ends the text.
# Otherwise, the text is a single JSON value if and only if it parses as exactly one element of a longer array.
_JSON_DOCUMENT_EXPR = """CASE WHEN octet_length(substring_index(payload_json, '}', 1)) = octet_length(payload_json) - 1
    OR json_array_length('[' || payload_json || ']') = 1 AND json_array_length('[' || payload_json || ',0]') = 2
    THEN payload_json END"""
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_payload(keys: Iterable[str]) -> str:
    """Build a select expression that parses the payload into the struct that ``cell`` reads from.

    Exploding a one-element array leaves the rows unchanged but blocks predicate pushdown. Without it, every filter on
    a derived column would parse the JSON again.
    """
    schema = ", ".join(f"`{key}` string" for key in dict.fromkeys(keys))
    return f"explode(array(from_json({_JSON_DOCUMENT_EXPR}, {quote(schema)}, {_STRICT_JSON_OPTIONS}))) AS cells"


def cell(key: str) -> str:
    """Return the string value for ``key``, or null if the key is absent or the payload is not a JSON object."""
    return f"cells.`{key}`"


def payload_map() -> str:
    """Parse the whole payload into a map of strings, or null if it is not a JSON object."""
    return f"from_json({_JSON_DOCUMENT_EXPR}, 'map<string, string>', {_STRICT_JSON_OPTIONS})"


def json_value(text: str) -> str:
    """Serialise the text as a JSON string, or as JSON ``null`` if it is null."""
    return f"btrim(to_json(array({text})), '[]')"
