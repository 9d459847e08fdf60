"""Exact decimal arithmetic for money and weights.

Spark reduces the scale of a high-precision product or quotient to as little as six. Rounding that result again is wrong
about once in 20,000 rows, so the helpers here pick operand types for which the result is rounded exactly once, half
away from zero. Operands too large for those types are split into integer and fractional parts, which is slower but
equally exact. Overflow returns null, and occurs only for an operand of 1e26 or more or a result too large for its type.
"""

from freightmart.functions.binding import let

# Types for a single parsed amount, any quotient of two amounts, and any sum of amounts.
AMOUNT_TYPE = "decimal(28,9)"
QUOTIENT_TYPE = "decimal(37,9)"
TOTAL_TYPE = "decimal(38,9)"

_OPERAND_TYPE = "decimal(35,9)"


def exact_sum(left: str, right: str) -> str:
    """Add two totals, keeping all nine decimal places. Adding them at maximum precision would round off the last."""
    return (
        f"(try_cast({left} AS {QUOTIENT_TYPE}) + try_cast({right} AS {QUOTIENT_TYPE}))"
    )


def exact_difference(left: str, right: str) -> str:
    return exact_sum(left, f"-({right})")


def decimal_divide(dividend: str, divisor: str) -> str:
    """Divide two scale-9 decimals, returning a scale-9 result, or null for a zero divisor."""
    # decimal(29,9) is the only dividend type for which Spark gives the result a scale of nine.
    fast_path = f"try_cast(try_divide(try_cast({dividend} AS decimal(29,9)), {divisor}) AS {QUOTIENT_TYPE})"
    return f"if(abs({dividend}) >= 1e20BD, {_long_division(dividend, divisor, 9)}, {fast_path})"


def decimal_multiply(left: str, right: str, scale: int) -> str:
    """Multiply two scale-9 decimals, rounding to ``scale`` decimal places."""
    fast_path = f"round(try_cast({left} AS decimal(18,9)) * try_cast({right} AS decimal(19,9)), {scale})"
    is_large = f"abs({left}) >= 1e9BD OR abs({right}) >= 1e10BD"
    return f"if({is_large}, {_multiply_by_parts(left, right, scale)}, cast({fast_path} AS decimal(38,{scale})))"


def ratio(dividend: str, divisor: str) -> str:
    """Divide two exact totals, returning an unrounded double, or null for a zero divisor."""
    return f"try_divide(double({dividend}), double({divisor}))"


def rounded_ratio(dividend: str, divisor: str, scale: int) -> str:
    """Divide two exact totals, rounding to ``scale`` decimal places (at most five). Return null for a zero divisor."""
    return _long_division(dividend, divisor, scale)


def log_bucket(value: str, resolution: int) -> str:
    """Return a log-scale bucket index, non-decreasing in ``value``, with ``resolution`` buckets per factor of e."""
    return (
        f"floor(signum(double({value})) * log1p(abs(double({value}))) * {resolution})"
    )


def _long_division(dividend: str, divisor: str, scale: int) -> str:
    """Divide digit by digit. Truncating the quotient one digit beyond ``scale`` does not affect its rounding."""

    def build_state(digits: str, remainder: str) -> str:
        return f"named_struct('digits', {digits}, 'rest', cast({remainder} % pair.y AS {_OPERAND_TYPE}))"

    step = build_state(
        "so_far.digits * 10 + so_far.rest * 10BD div pair.y", "so_far.rest * 10BD"
    )
    digits = f"aggregate(sequence(0, {scale}), {build_state('0L', 'pair.x')}, (so_far, place) -> {step}).digits"
    quotient = _add_rounded_fraction(
        "try_divide(pair.x - pair.x % pair.y, pair.y)",
        f"{digits} * 1e-{scale + 1}BD",
        scale,
    )
    return let(
        f"CASE WHEN pair.y <> 0 THEN {quotient} END",
        pair=_operand_struct(dividend, divisor),
    )


def _multiply_by_parts(left: str, right: str, scale: int) -> str:
    """Multiply via four partial products. They share a sign, so only the sum of their fractions needs rounding."""
    x_int, y_int = (
        f"cast({operand} - {operand} % 1 AS decimal(26,0))"
        for operand in ("pair.x", "pair.y")
    )
    x_frac, y_frac = (
        f"cast({operand} % 1 AS decimal(9,9))" for operand in ("pair.x", "pair.y")
    )
    integer_part = f"try_add(try_multiply({x_int}, {y_int}), cast(mixed - mixed % 1 AS decimal(27,0)))"
    product = _add_rounded_fraction(
        integer_part, f"mixed % 1 + {x_frac} * {y_frac}", scale
    )
    return let(
        product,
        pair=_operand_struct(left, right),
        mixed=f"{x_int} * {y_frac} + {x_frac} * {y_int}",
    )


def _operand_struct(left: str, right: str) -> str:
    return f"named_struct('x', try_cast({left} AS {_OPERAND_TYPE}), 'y', try_cast({right} AS {_OPERAND_TYPE}))"


def _add_rounded_fraction(integer_part: str, fraction: str, scale: int) -> str:
    rounded = f"cast({fraction} AS decimal({scale + 1},{scale}))"
    return f"try_cast(try_cast({integer_part} AS decimal({37 - scale},0)) + {rounded} AS decimal(37,{scale}))"
