"""Conversion of Python values to Spark SQL literals."""

from collections.abc import Iterable


def quote(text: str) -> str:
    """Quote ``text`` as a SQL string literal. ``${...}`` is also escaped to prevent Spark's variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate testing ``value`` against the strings in ``choices``; false if there are none."""
    literals = ", ".join(map(quote, choices))
    return f"{value} IN ({literals})" if literals else "false"
