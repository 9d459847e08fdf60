"""Test the scalar functions against hand-picked cases and Python reference implementations."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest

from freightmart.functions import decimals
from freightmart.functions.cells import number, utc_day
from freightmart.functions.literals import quote
from freightmart.functions.payload import payload_map
from freightmart.functions.sql import register_functions
from freightmart.functions.text import (
    WORD_DELIMITERS,
    clean_name,
    field_key,
    title_case,
    trimmed,
    upper_code,
)


def evaluate_sql_expr(spark, sql: str, kind=pa.string(), **columns: list) -> list:
    table = pa.table({name: pa.array(values, kind) for name, values in columns.items()})
    # Repartition so that Spark runs the generated code instead of constant-folding the local relation.
    indexed_df = spark.createDataFrame(
        table.append_column("position", pa.array(range(len(table))))
    ).repartition(2)
    return [
        value for _, value in sorted(indexed_df.selectExpr("position", sql).collect())
    ]


def assert_parses(spark, build_expr, expected: dict) -> None:
    assert (
        dict(
            zip(
                expected,
                evaluate_sql_expr(spark, build_expr("text"), text=list(expected)),
            )
        )
        == expected
    )


def test_parses_numbers(spark):
    valid_cases = {
        **{
            "12": "12",
            "+12": "12",
            " -3.5  ": "-3.5",
            "5.": "5",
            ".5": "0.5",
            "1.25E+02": "125",
            "007": "7",
        },
        **{
            "9.600000000000001": "9.6",
            "0.0000000005": "1e-9",
            "-0.0000000005": "-1e-9",
            "0.00000000049": "0",
        },
        **{
            "9999999999999999999": "9999999999999999999",
            "0e99": "0",
            "1e-400": "0",
            "7e-99999999999": "0",
        },
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "-",
        "1e19",
        "1e99999999999",
        "1e",
        "1,204.50",
        "£310",
        "NaN",
        "Infinity",
    ]
    invalid_inputs += ["1.2.3", "(3.5)", "12 t", "1 2", "١٢", "1d", "0x1F", "12\n"]
    assert_parses(
        spark,
        number,
        {
            **{k: Decimal(v) for k, v in valid_cases.items()},
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_number_range_check_combines_mantissa_and_exponent(spark):
    zeros = "0" * 20_000
    expected = {
        f"1{zeros}e-20000": 1,
        f"0.{zeros}25e20001": 2.5,
        f"1{zeros}e-19980": None,
        f"1{zeros}e-20010": 0,
    }
    assert_parses(
        spark,
        number,
        {**expected, f"0e{'9' * 400}": 0, f"1e{zeros}2": 100, f"1{'0' * 24}e-1": None},
    )


def test_payload_must_be_single_json_object(spark):
    valid_cases = {'{"a":"5"}': "5", ' {"a": "}{é"} \n': "}{é", '{"a":"6"}\t': "6"}
    invalid_inputs = [
        '{"a":"5"}{"x":"1"}',
        '{"a":"6"}}',
        '{"a":"5"},{"x":"1"}',
        '{"a":"5"}]}',
        '{"a":"5"},0]}',
        '{"a":"5"} x',
    ]
    invalid_inputs += ['[{"a":"5"}]', '{"a":"5"', '{"a":"}', "5", "", None]
    texts = [*valid_cases, *invalid_inputs]
    assert evaluate_sql_expr(spark, f"{payload_map()}['a']", payload_json=texts) == [
        valid_cases.get(text) for text in texts
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_parses_dates_as_utc_in_any_session_time_zone(spark, settings, zone):
    settings("spark.sql.session.timeZone", zone)
    valid_inputs = [
        "2025-06-02",
        "2025-6-2",
        " 2025-06-02 ",
        "2025-06-02 23:59:59",
        "2025-06-02T00:00:00Z",
    ]
    valid_inputs += [
        "2025-06-02 23:59:59.9999999999",
        "2025-06-03T00:30:00+01:00",
        "2025-06-01T20:00:00.5-04:00",
    ]
    invalid_inputs = [
        None,
        "",
        "45812",
        "2025",
        "2025-09",
        "09:45:00",
        "14/07/2025",
        "2025-06-31",
        "2025-02-29",
    ]
    invalid_inputs += [
        "2025-06-02 07:30",
        "2025-06-02 24:00:00",
        "2025-06-02 07:60:00",
        "2025-06-02Z",
        "2025-06-02 soon",
    ]
    invalid_inputs += [
        "0000-01-01",
        "12025-06-02",
        "2025-06-31T07:30:00+01:00",
        "2025-06-02T07:30:00 CET",
    ]
    invalid_inputs += ["0001-01-01T00:00:00+01:00", "9999-12-31T23:00:00-05:00"]
    expected = {
        **dict.fromkeys(valid_inputs, date(2025, 6, 2)),
        **dict.fromkeys(invalid_inputs),
    }
    assert_parses(
        spark, utc_day, {**expected, "1969-12-31T12:00:00+01:00": date(1969, 12, 31)}
    )


def test_normalises_names(spark):
    expected = {
        "o'VARK-ÉLAN (uk) 4X4": "O'vark-Élan (Uk) 4x4",
        "  p&p\t": "P&P",
        "a - b--c": "A - B--C",
    }
    assert_parses(
        spark,
        clean_name,
        {**expected, "two  spaces": "Two  Spaces", " ": "", "": "", None: None},
    )
    assert_parses(
        spark, clean_name, {"ßeta": "SSeta", "ǆep": "Ǆep", "ﬁle-ﬁle": "FIle-FIle"}
    )
    assert_parses(
        spark, title_case, {" coil ": " Coil ", "\tst.helens ": "\tSt.Helens "}
    )
    assert_parses(
        spark, upper_code, {" bâché méga\n": "BÂCHÉ MÉGA", "\t": "", None: None}
    )


def test_name_normalisation_matches_reference_on_random_input(spark):
    def capitalise_words(text: str) -> str:
        prev_chars = " " + text
        return "".join(
            char.upper() if prev.isspace() or prev in WORD_DELIMITERS else char.lower()
            for prev, char in zip(prev_chars, text)
        )

    rng = random.Random(1)
    alphabet = "abXYéÔŵßǆﬁ4'=`́🚚" * 2 + "-- \t\n  " * 2 + WORD_DELIMITERS
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    assert_parses(spark, trimmed, {text: text.strip() for text in texts})
    assert_parses(spark, title_case, {text: capitalise_words(text) for text in texts})
    assert_parses(
        spark, clean_name, {text: capitalise_words(text.strip()) for text in texts}
    )


def test_long_strings_are_not_truncated(spark):
    long_text = "ab-c " * 20_000
    assert_parses(spark, clean_name, {f"\t{long_text}": ("Ab-C " * 20_000).strip()})
    assert_parses(
        spark, number, {"0" * 30_000 + "1": Decimal(1), "1" * 30_000 + "x": None}
    )


def test_normalises_headers_to_field_keys(spark):
    expected = {
        "Order Weight (T)": "order_weight_t",
        " Rate / Tonne*": "rate_tonne",
        "CO2\n(kg)": "co2_kg",
    }
    assert_parses(
        spark,
        field_key,
        {**expected, "Réf. £": "r_f", "__Trailer__No": "trailer_no", "£": ""},
    )


def test_decimal_arithmetic_avoids_double_rounding(spark):
    rng = random.Random(2)
    pairs = [
        (rng.randrange(-(10**14), 10**14), rng.randrange(1, 10**12))
        for _ in range(2000)
    ]
    pairs = [(Decimal(a).scaleb(-9), Decimal(b).scaleb(-9)) for a, b in pairs]
    # Cover results just below a tie, which double rounding would round up, and exact ties of either sign.
    near_ties = [
        ("0.004999999", "1"),
        ("0.000000045", "100"),
        ("0.01", "0.499999999"),
        ("0.014999999", "3"),
    ]
    pairs += [
        (Decimal(a), Decimal(b))
        for a, b in [*near_ties, ("0.01", "2"), ("-0.01", "2"), ("0.01", "-0.5")]
    ]
    a, b = map(list, zip(*pairs))

    def assert_matches_reference(sql: str, reference_fn, scale: int) -> None:
        with localcontext(prec=80):
            expected = [
                reference_fn(x, y).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
                for x, y in pairs
            ]
        assert evaluate_sql_expr(spark, sql, pa.decimal128(38, 9), a=a, b=b) == expected

    assert_matches_reference(decimals.decimal_divide("a", "b"), lambda x, y: x / y, 9)
    assert_matches_reference(decimals.rounded_ratio("a", "b", 2), lambda x, y: x / y, 2)
    assert_matches_reference(decimals.rounded_ratio("a", "b", 5), lambda x, y: x / y, 5)
    assert_matches_reference(
        decimals.decimal_multiply("a", "b", 2), lambda x, y: x * y, 2
    )
    assert_matches_reference(decimals.exact_difference("a", "b"), lambda x, y: x - y, 9)


def test_decimal_arithmetic_preserves_precision_for_large_operands(spark):
    rng = random.Random(3)

    def make_random_decimals(integer_digits: int) -> list[Decimal]:
        return [
            Decimal(
                f"{rng.choice('+-')}{rng.randrange(1, 10 ** (integer_digits + 9))}e-9"
            )
            for _ in range(300)
        ]

    def assert_matches_reference(
        sql: str, reference_fn, scale: int, a: list, b: list
    ) -> None:
        with localcontext(prec=80):
            expected = [
                reference_fn(x, y).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
                for x, y in zip(a, b)
            ]
        assert evaluate_sql_expr(spark, sql, pa.decimal128(38, 9), a=a, b=b) == expected

    near_tie = [Decimal("1000000000000000000000.004999999")], [Decimal(1)]
    for a_digits, b_digits in ((22, 2), (25, 24), (21, 0), (5, 25)):
        a, b = (
            make_random_decimals(a_digits) + near_tie[0],
            make_random_decimals(b_digits) + near_tie[1],
        )
        assert_matches_reference(
            decimals.decimal_divide("a", "b"), lambda x, y: x / y, 9, a, b
        )
        assert_matches_reference(
            decimals.rounded_ratio("a", "b", 2), lambda x, y: x / y, 2, a, b
        )
    for a_digits, b_digits in ((19, 5), (12, 12), (0, 24)):
        a, b = (
            make_random_decimals(a_digits) + near_tie[0],
            make_random_decimals(b_digits) + near_tie[1],
        )
        for scale in (2, 12):
            assert_matches_reference(
                decimals.decimal_multiply("a", "b", scale),
                lambda x, y: x * y,
                scale,
                a,
                b,
            )


def test_decimal_arithmetic_handles_zero_null_and_large_operands(spark):
    columns = {
        "a": [Decimal(1), None, Decimal(10) ** 24],
        "b": [Decimal(0), Decimal(1), Decimal(4)],
    }
    for sql in (decimals.decimal_divide("a", "b"), decimals.rounded_ratio("a", "b", 2)):
        assert evaluate_sql_expr(spark, sql, pa.decimal128(38, 9), **columns) == [
            None,
            None,
            25 * 10**22,
        ]
    assert evaluate_sql_expr(
        spark, decimals.decimal_multiply("a", "b", 2), pa.decimal128(38, 9), **columns
    ) == [0, None, 4 * 10**24]


@pytest.mark.parametrize(
    "text",
    ["", "it's", "back\\slash\\", "\\u0041 \\n 100\\%", 'a "b"\nc → d', "${env:HOME}"],
)
def test_quoted_literals_round_trip(spark, text):
    assert spark.sql(f"SELECT {quote(text)}").first()[0] == text


def test_registered_functions_are_callable_from_sql(spark):
    register_functions(spark)
    row = spark.sql(
        "SELECT read_number(' 1E2'), read_day('2025-6-2'), clean_name(' st-o '), field_key('A b')"
    ).first()
    assert tuple(row) == (100, date(2025, 6, 2), "St-O", "a_b")
