"""Tests for string parsing, exact rounding and calendar attributes. All malformed values are synthetic."""

import random
import re
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from loanloom.functions import arithmetic, dates, parsing
from loanloom.functions.hashing import content_hash
from loanloom.functions.sql import to_aliased_columns, quoted
from tests.samples import make_df


def evaluate(spark, expression: str, texts: list) -> list:
    df = make_df(spark, {"text": "string"}, [{"text": text} for text in texts])
    return [value for (value,) in df.selectExpr(expression).collect()]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_int,
            {"7": 7, " +07\t": 7, "-2147483648": -2147483648, "\r\n12\n": 12},
            ["12.0", "1e2", "2147483648", "1_000", "0x1F", "1 2", "\x0b5", "٣", "-"],
        ),
        (
            parsing.parse_decimal,
            {
                "5.": 5,
                ".5": 0.5,
                "2E-2": Decimal("0.02"),
                "0e50": 0,
                "1e-999999999": 0,
                "5e-19": Decimal("1e-18"),
            },
            [
                "NaN",
                "Infinity",
                "1,5",
                "1e20",
                "1e2147483647",
                "1e",
                ".",
                "1.5d",
                "١.٥",
            ],
        ),
        (
            parsing.parse_date,
            {"2024-02-29": date(2024, 2, 29), "\t0001-01-01 ": date(1, 1, 1)},
            [
                "2024-02-30",
                "2024",
                "2024-3-5",
                "20240305",
                "2024-03-05 junk",
                "0000-01-01",
                "05/03/2024",
            ],
        ),
        (
            parsing.parse_boolean,
            {
                "1": True,
                " Yes ": True,
                "T": True,
                "0": False,
                "NO": False,
                "false": False,
            },
            ["y", "n", "sim", "2", "\ttrue"],
        ),
    ],
)
def test_parsers_accept_only_supported_formats(spark, parse, readable, unreadable):
    cases = readable | dict.fromkeys([*unreadable, None, "", "  "])
    assert dict(zip(cases, evaluate(spark, parse("text"), list(cases)))) == cases


def test_clean_text_trims_only_spaces(spark):
    cleaned = evaluate(
        spark, parsing.clean_text("text", "upper"), [" médio ", "\tsp", " ", None]
    )
    assert cleaned == ["MÉDIO", "\tSP", None, None]


def parse_decimal(text: str, pattern: str) -> Decimal | None:
    if not re.fullmatch(pattern, text.strip(" \t\r\n"), re.ASCII):
        return None
    number = Decimal(text)
    return (
        number.quantize(Decimal("1e-18"), ROUND_HALF_UP, Context(prec=60))
        if abs(number) < 10**20
        else None
    )


def test_numeric_fast_path_matches_reference_parser(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("0011599..+- \te\x01", k=rng.randint(1, 6)))
        for _ in range(20_000)
    ]
    is_plain = parsing.are_plain_numbers(["text"])
    patterns = {
        parsing.parse_int: r"[+-]?\d+",
        parsing.parse_decimal: r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?",
    }
    for parse, pattern in patterns.items():
        assert evaluate(spark, parse("text", is_plain), texts) == [
            parse_decimal(text, pattern) for text in texts
        ]


def test_safe_divide_rounds_half_up_without_double_rounding(spark):
    cases = {
        ("2.01", 2): "1.01",
        ("-2.01", 2): "-1.01",
        ("499.99", 100_000): "0.00",
        ("4999999.99", 10**9): "0.00",
    }
    actual = (
        spark.range(1)
        .selectExpr(*(arithmetic.safe_divide(a, str(b), 12, 2) for a, b in cases))
        .first()
    )
    assert list(map(str, actual)) == list(cases.values())


def test_percent_handles_large_counts_and_is_null_for_zero_total(spark):
    cases = {
        (5 * 10**10 - 1, 10**15): 0,
        (2 * 10**12, 3 * 10**12): Decimal("66.67"),
        (0, 0): None,
    }
    actual = (
        spark.range(1)
        .selectExpr(
            *(arithmetic.percent(f"{count}L", f"{total}L") for count, total in cases)
        )
        .first()
    )
    assert list(actual) == list(cases.values())


def test_calendar_attributes_use_iso_week_and_calendar_year(spark):
    date_expr = "DATE '2024-12-30'"
    row = (
        spark.range(1)
        .select(
            to_aliased_columns(
                {
                    "key": dates.date_key(date_expr),
                    **dates.calendar_attributes(date_expr),
                }
            )
        )
        .first()
    )
    assert tuple(row) == (20241230, 30, 12, "December", 4, 2024, 1, 1, "Monday", False)


def test_utc_now_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/Sao_Paulo")
    now = datetime.fromisoformat(
        spark.range(1).selectExpr(f"string({dates.UTC_NOW})").first()[0]
    )
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_content_hash_distinguishes_nulls_empty_strings_and_column_positions(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "null"),
        ('a","', ""),
        ("a", '","'),
    ]
    df = make_df(
        spark, {"x": "string", "y": "string"}, [{"x": x, "y": y} for x, y in pairs * 2]
    )
    assert df.selectExpr(content_hash(["x", "y"])).distinct().count() == len(pairs)


def test_quoted_string_round_trips_through_sql_parser(spark):
    text = 'it\'s \\ a "test"\n${system:user.name} 100%'
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text
