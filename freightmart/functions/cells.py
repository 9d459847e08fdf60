"""Parsing of spreadsheet text into numbers and dates. Invalid input returns null and never raises an error.

Spark's casts are too permissive on their own: they read the date serial ``45812`` as a year, ``09:45:00`` as today, and
digits of any script as numbers. Each cast is therefore guarded by a regex for the expected format.
"""

from freightmart.functions.decimals import AMOUNT_TYPE
from freightmart.functions.literals import quote

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_TIME_PATTERN = r"[ T](?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(?:\.\d++)?"
_UTC_OFFSET_PATTERN = r"[+-]\d\d:\d\d"


def number(text: str) -> str:
    """Parse a signed decimal with an optional exponent and a magnitude below 1e19, rounded to nine decimal places."""
    value = f"try_cast({text} AS {AMOUNT_TYPE})"
    exponent = f"double(substring_index(lower({text}), 'e', -1))"
    # Scaling by a huge exponent could take minutes. Skip the cast unless the mantissa is long enough to offset it.
    scaled = (
        f"CASE WHEN {text} NOT RLIKE '^[^1-9eE]*+[1-9]' THEN 0"
        f" WHEN abs({exponent}) <= length({text}) + 20 THEN {value} WHEN {exponent} < 0 THEN 0 END"
    )
    has_exponent = _matches_pattern(text, _MANTISSA_PATTERN + r"[eE][+-]?\d++")
    return f"CASE WHEN {_matches_pattern(text, _MANTISSA_PATTERN)} THEN {value} WHEN {has_exponent} THEN {scaled} END"


def utc_day(text: str) -> str:
    """Parse an ISO date or timestamp to a UTC date in the years 1 to 9999. Assume UTC if there is no offset."""
    utc_date = timestamp_to_utc_date(f"try_cast({text} AS timestamp_ltz)")
    return (
        f"CASE WHEN {_matches_pattern(text, f'{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)?')} THEN try_cast({text} AS date)"
        f" WHEN {_matches_pattern(text, _DATE_PATTERN + _TIME_PATTERN + _UTC_OFFSET_PATTERN)} AND year({utc_date}) BETWEEN 1 AND 9999 THEN {utc_date} END"
    )


def timestamp_to_utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def _matches_pattern(text: str, pattern: str) -> str:
    anchored_pattern = rf"^ *+{pattern} *+\z"
    return f"{text} RLIKE {quote(anchored_pattern)}"
