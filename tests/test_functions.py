"""Test column expressions against exact arithmetic and selected edge cases."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from rotaledger.functions import dates, filters, money, routes, text
from rotaledger.functions.annuities import solve_growth_factor


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over columns passed as lists."""

    def evaluate_expression(expression, **columns) -> list:
        table = pa.table(columns)
        df = spark.createDataFrame(
            table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        )
        return df.select(expression).toArrow()[0].to_pylist()

    return evaluate_expression


def round_half_up_to_cents(value: Fraction) -> Decimal:
    cents = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value >= 0 else -cents).scaleb(-2)


def test_interest_is_exact_near_half_cent_boundaries(evaluate):
    rng = random.Random(1)
    cases = [
        (
            Decimal(rng.randint(-(10**8), 10 ** rng.randint(6, 19))).scaleb(-6),
            Decimal(rng.randint(0, 999_999)).scaleb(-6),
            rng.randint(0, 4000),
            rng.randint(1, 100),
        )
        for _ in range(500)
    ]
    for half_cents in (1, 3, 699, 2_000_001, -2099, 10**11 + 1):
        boundary = Decimal("1.825") * half_cents
        for offset in (-1, 0, 1):
            cases.append(
                (boundary + Decimal(offset).scaleb(-6), Decimal("0.000001"), 10**6, 1)
            )
    principal, rate, days, parts = map(list, zip(*cases))
    interest = money.simple_interest("principal", "rate", "days", "parts")
    assert evaluate(
        interest, principal=principal, rate=rate, days=days, parts=parts
    ) == [
        round_half_up_to_cents(Fraction(p) * Fraction(r) * d / (365 * n))
        for p, r, d, n in cases
    ]


def test_interest_is_null_for_zero_parts_or_null_principal(evaluate):
    interest = money.simple_interest("principal", "0.1", "365", "parts")
    assert evaluate(interest, principal=[100, 100, None], parts=[4, 0, 4]) == [
        2.5,
        None,
        None,
    ]


def test_fees_are_rounded_to_cents_then_whole_units(evaluate):
    amounts = [Decimal(amount) for amount in ("3.494", "3.496", "10.495", "-3.496")]
    assert evaluate(money.round_to_whole_units("x"), x=amounts) == [3, 4, 11, -4]


def test_caps_and_totals_handle_nulls(evaluate):
    capped = evaluate(money.cap_at("x", "cap"), x=[5, 1, None, 5], cap=[3, 3, 3, None])
    assert capped == [3, 1, None, 5]
    assert evaluate(money.clamp_zero("x"), x=[-1, 2, None]) == [0, 2, 0]
    assert evaluate(money.net_total("x", "y"), x=[5, None], y=[None, 2]) == [3]
    assert evaluate(money.total("x", "x > 9"), x=[5, None]) == [0]


def test_days_between_truncates_toward_zero_and_ignores_dst(evaluate):
    start = [
        datetime(2024, 1, 1, 18),
        datetime(2024, 1, 3, 6),
        datetime(2024, 3, 10, 2, 30),
    ]
    end = [
        datetime(2024, 1, 2, 6),
        datetime(2024, 1, 1, 18),
        datetime(2024, 3, 11, 2, 30),
    ]
    assert evaluate(dates.days_between("a", "b"), a=start, b=end) == [0, -1, 1]
    assert evaluate(dates.hour_start("a"), a=start[2:]) == [datetime(2024, 3, 10, 2)]


def test_date_cutoff_is_midnight_but_date_range_includes_full_day(evaluate):
    times = [
        datetime(2024, 6, 30),
        datetime(2024, 6, 30, 23, 59),
        datetime(2024, 7, 1),
        None,
    ]
    assert evaluate(dates.is_on_or_before("t", "2024-06-30"), t=times) == [
        True,
        False,
        False,
        None,
    ]
    in_date_range = dates.on_days("t", "2024-06-30", "2024-06-30")
    assert evaluate(in_date_range, t=times) == [True, True, False, None]


def test_month_range_spans_year_boundary():
    assert dates.month_range("2023-12-31", "2024-01-01") == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]


def test_extract_leading_integer(evaluate):
    cases = {
        "12/A": 12,
        "  007b": 7,
        "G/9": 0,
        "": 0,
        "-3": 0,
        "9" * 20: 10**20 - 1,
        "9" * 21: 0,
        None: None,
    }
    assert evaluate(text.extract_leading_integer("x"), x=list(cases)) == list(
        cases.values()
    )


def test_search_preserves_wildcards_and_accents_and_matches_backslashes_literally(
    evaluate,
):
    names = ["Dorle", "ORÉ", "a\\b", None]
    assert evaluate(text.like_search("x", "OR_e"), x=names) == [
        True,
        False,
        False,
        None,
    ]
    assert evaluate(text.like_search("x", "ré"), x=names) == [False, True, False, None]
    assert evaluate(text.like_search("x", "\\"), x=names) == [False, False, True, None]
    assert evaluate(text.like_search("x", ""), x=names) == [True] * 4
    assert evaluate(text.matches_wildcard("x", "a_%\\*"), x=["a_%\\/z", "ab%\\"]) == [
        True,
        False,
    ]


def test_unset_filters_match_all_rows_including_nulls(evaluate):
    assert evaluate(filters.optional_filter("x", 0), x=[1, None]) == [True, True]
    assert evaluate(filters.in_list_filter("x", None), x=[1, None]) == [True, True]
    assert not any(evaluate(filters.in_list_filter("x", []), x=[1, None]))


def test_routes_split_at_last_separator(evaluate):
    inputs = ["a/b", "a/b.c|d", "a b.", ""]
    assert evaluate(routes.extract_route_controller("x"), x=inputs) == [
        "a/b",
        "a/b.c",
        "a b",
        "",
    ]
    assert evaluate(routes.extract_route_method("x"), x=inputs) == [
        "index",
        "d",
        "",
        "index",
    ]
    assert evaluate(routes.clean_route("x"), x=inputs) == ["a/b", "a/b.c.d", "ab.", ""]


def test_growth_factor_matches_known_solutions(evaluate):
    cases = [
        (100.0, [(1, 1, 110)], 1.1),
        (1000.0, [(1, 10, 100)], 1.0),
        (1e12, [(2, 2, 0.01)], 1e-7),
        (0.01, [(1, 1, 1e12)], 1e14),
        (50.0, [(1, 2**31 - 1, 1)], 1.02),
        (2000 + 0.01 * 2.0**100, [(1, 1, 1000), (100, 100, 0.01)], 0.5),
    ]
    loans, schedules, expected = zip(*cases)
    fields = ("first", "last", "amount")
    repayments = [
        [dict(zip(fields, map(float, segment))) for segment in schedule]
        for schedule in schedules
    ]
    actual = evaluate(
        solve_growth_factor("loan", "repayments"), loan=loans, repayments=repayments
    )
    assert actual == pytest.approx(expected, rel=1e-11)


def test_growth_factor_raises_when_solver_does_not_converge(evaluate, monkeypatch):
    monkeypatch.setattr("rotaledger.functions.annuities._MAX_STEPS", 2)
    repayments = [[{"first": 1.0, "last": 10.0, "amount": 120.0}]]
    with pytest.raises(Exception, match="has not converged"):
        evaluate(
            solve_growth_factor("loan", "repayments"),
            loan=[1000.0],
            repayments=repayments,
        )
