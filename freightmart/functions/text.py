"""Normalisation of names, codes and column headers."""

from freightmart.functions.literals import quote

# Punctuation after which a new word starts. Apostrophes and digits are not delimiters: "O'vark 4x4".
WORD_DELIMITERS = '[](){}/|\\<>!?@"^#$&~_,.:;*%+-'

_WORD_START_PATTERN = quote(
    "(?<=[" + "".join("\\" + char for char in WORD_DELIMITERS) + r"\p{IsWhite_Space}])"
)
_TRIMMED_TEXT_PATTERN = quote(r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?")
# initcap splits words on spaces only, and can differ from upper on non-ASCII characters.
_INITCAP_SAFE_PATTERN = quote(r"^[A-Za-z0-9 ']*+\z")


def unchanged(text: str) -> str:
    """Return the text exactly as it appears in the source file."""
    return text


def trimmed(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes plain spaces only."""
    return f"regexp_extract({text}, {_TRIMMED_TEXT_PATTERN}, 0)"


def upper_code(text: str) -> str:
    """Trim and upper-case a code, such as an equipment type."""
    return f"upper({trimmed(text)})"


def title_case(text: str) -> str:
    """Convert to title case, starting a new word after each whitespace or ``WORD_DELIMITERS`` character."""
    return f"if({text} RLIKE {_INITCAP_SAFE_PATTERN}, initcap({text}), {_capitalise_words(text)})"


def clean_name(text: str) -> str:
    """Trim and title-case a place, carrier or customer name."""
    return f"if({text} RLIKE {_INITCAP_SAFE_PATTERN}, initcap(trim({text})), {_capitalise_words(trimmed(text))})"


def field_key(header: str) -> str:
    """A column header as a payload key: ``Order Weight (T)`` becomes ``order_weight_t``."""
    return f"btrim(regexp_replace(lower({header}), '[^a-z0-9]+', '_'), '_')"


def _capitalise_words(text: str) -> str:
    words = f"split(lower({text}), {_WORD_START_PATTERN})"
    return f"array_join(transform({words}, word -> upper(substr(word, 1, 1)) || substr(word, 2)), '')"
