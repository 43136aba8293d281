"""Test column expressions against plain Python equivalents. The input strings are synthetic."""

import csv
import io
import itertools
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions import categories, dates, display, numbers, parsing, text
from careledger.schemas import DATE, INT, MONEY, RATE
from tests.tables import make_df, values


def applied(spark, data_type: str, inputs, *expressions) -> list:
    return values(
        make_df(spark, f"x {data_type}", [[value] for value in inputs]), *expressions
    )


def test_normalize_text_examples(spark):
    cases = {
        "o'neil": "O'Neil",
        "mei-lin": "Mei-Lin",
        "SMS": "Sms",
        "\tana ": "Ana",
        " \n": "",
        None: None,
    }
    assert applied(spark, "string", cases, text.normalize_text("x")) == list(
        cases.values()
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("abZ9 '-\t\n  éÖяЮラ𠮷$\\"), min_size=40))
def test_normalize_text_capitalises_every_run_of_letters(spark, texts):
    def normalize(value: str) -> str:
        return "".join(
            "".join(run).capitalize()
            for _, run in itertools.groupby(value.strip(), str.isalpha)
        )

    assert applied(spark, "string", texts, text.normalize_text("x")) == list(
        map(normalize, texts)
    )


def test_long_strings_are_normalized_and_split_without_truncation(spark):
    assert applied(spark, "string", ["ab-" * 30_000], text.normalize_text("x")) == [
        "Ab-" * 30_000
    ]
    assert applied(
        spark, "string", ['"' + 'a,""' * 30_000 + '",z'], parsing.split_csv("x")
    ) == [['a,"' * 30_000, "z"]]


def test_full_name_and_padded_id_formatting(spark):
    assert applied(
        spark, "string", ["Ana", None], text.full_name("x", F.lit("Bo"))
    ) == ["Ana Bo", None]
    assert applied(spark, "long", [7, 123456], text.format_padded_id("P", "x", 4)) == [
        "P0007",
        "P123456",
    ]


def test_calendar_parts_match_python_datetime(cluster_like):
    days = [date(2019, 12, 20) + timedelta(days=n) for n in range(2600)]
    parts = dates.calendar_parts("x")
    actual = applied(
        cluster_like,
        "date",
        days,
        *parts.values(),
        dates.iso_year_week("x"),
        dates.month_label("x"),
    )
    for day, row in zip(days, actual, strict=True):
        week_start = day - timedelta(days=day.weekday())
        week = f"{week_start}/{week_start + timedelta(days=6)}"
        quarter = (day.month + 2) // 3
        assert row == (
            day.month,
            f"{day:%b}",
            day.year,
            week,
            quarter,
            f"{day:%A}",
            int(f"{day:%G%V}"),
            f"{day:%b %Y}",
        )


def test_days_since_age_and_lead_time(spark):
    as_of = date(2024, 12, 31)
    expressions = (
        dates.days_since("x", as_of),
        dates.age_at("x", as_of),
        dates.lead_time(F.lit(as_of), "x"),
    )
    actual = applied(
        spark, "date", ["2024-01-01", "2024-01-02", "2025-01-01"], *expressions
    )
    assert actual == [(365, 1, 365), (364, 0, 364), (-1, -1, -1)]


def test_week_starts_between(spark):
    actual = applied(
        spark,
        "date",
        ["2024-12-23", "2024-12-31"],
        dates.week_starts_between("x", F.lit(date(2025, 1, 5))),
    )
    assert actual == [[date(2024, 12, 23), date(2024, 12, 30)], None]


def test_utc_date_ignores_session_time_zone(cluster_like):
    actual = applied(
        cluster_like,
        "timestamp",
        ["2024-06-01 00:00", "1969-12-31 23:59:59.999999"],
        dates.utc_date("x"),
    )
    assert actual == [date(2024, 6, 1), date(1969, 12, 31)]


def test_percentages_are_rounded_from_exact_value(spark):
    ratios = [
        (part, whole) for whole in (3, 16, 80, 400, 2000) for part in range(whole + 1)
    ]
    ratios += [(10**12 + offset, 16 * 10**12) for offset in (-1, 0, 1)]
    exact = numbers.exact_percent("part", "whole")
    df = make_df(spark, "part long, whole long", ratios)
    tenths = [Fraction(1000 * part, whole) for part, whole in ratios]
    assert values(df, numbers.round_half_even(exact, 1)) == [
        round(value) / 10 for value in tenths
    ]
    assert values(df, numbers.round_half_up(exact, 1)) == [
        int(value + Fraction(1, 2)) / 10 for value in tenths
    ]


def test_rounding_negative_ties(spark):
    actual = applied(
        spark,
        "decimal(8,2)",
        [-2.5, -3.5],
        numbers.round_half_even("x"),
        numbers.round_half_up("x"),
    )
    assert actual == [(-2, -3), (-4, -4)]


def test_clip_indicator_and_ratio_null_handling(spark):
    assert applied(spark, "int", [-5, 50, 111, None], numbers.clip("x", 0, 110)) == [
        0,
        50,
        110,
        None,
    ]
    assert applied(spark, "int", [1, 2, None], numbers.indicator(F.col("x") == 1)) == [
        1,
        0,
        None,
    ]
    assert applied(spark, "int", [32, 0], numbers.followup_ratio(F.lit(1), "x")) == [
        Decimal("0.0312"),
        None,
    ]


def test_bounded_and_unbounded_lead_buckets_differ_only_out_of_range(spark):
    in_range = {
        1: "Same-week",
        3: "Same-week",
        4: "1 week",
        7: "1 week",
        8: "2 weeks",
        14: "2 weeks",
        15: "1 month",
    }
    in_range |= {30: "1 month", 31: "30+ days", 999: "30+ days"}
    out_of_range = {-1: "Same-week", 0: "Same-week", 1000: "30+ days", None: "30+ days"}
    buckets = categories.lead_bucket_unbounded("x"), categories.lead_bucket_bounded("x")
    actual = applied(spark, "int", in_range | out_of_range, *buckets)
    assert actual == [(label, label) for label in in_range.values()] + [
        (label, None) for label in out_of_range.values()
    ]


def test_sla_band_and_urgency_thresholds(spark):
    bands = applied(
        spark, "double", [79.9, 80.0, 89.9, 90.0, None], categories.sla_band("x")
    )
    assert bands == ["red", "amber", "amber", "green", None]
    assert applied(spark, "int", [60, 61, None], categories.is_urgent("x")) == [
        False,
        True,
        None,
    ]


def test_format_display_value(spark):
    expressions = [
        display.format_display_value("x", kind)
        for kind in ("money", "percent", "decimal")
    ]
    assert applied(spark, "double", [12345678.0, None], *expressions) == [
        ("12,345,678", "12345678.0%", "12345678.0"),
        (None, None, None),
    ]
    with pytest.raises(ValueError, match="unknown display kind"):
        display.format_display_value("x", "roman")


def test_format_issue_detail(spark):
    revenue_detail = display.format_issue_detail(
        rules.REVENUE_DISCREPANCY, F.lit(Decimal("1000.00")), "x"
    )
    assert applied(spark, "decimal(8,2)", [1002.5], revenue_detail) == [
        "OPS: AED 1000 | CRM: AED 1002 (diff: AED 2)"
    ]
    status_detail = display.format_issue_detail(
        rules.STATUS_MISMATCH, "x", F.lit("100%")
    )
    assert applied(spark, "string", [None], status_detail) == ["OPS: nan | CRM: 100%"]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_csv_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(4))) for _ in range(4)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        applied(spark, "string", buffer.getvalue().splitlines(), parsing.split_csv("x"))
        == records
    )


def test_split_csv_rejects_malformed_quoting(spark):
    malformed = ['"a', 'a"b,c', '"a"b', '"a" ,b', '"a""', '"']
    assert applied(spark, "string", malformed, parsing.split_csv("x")) == [None] * len(
        malformed
    )


@pytest.mark.parametrize(
    ("kind", "accepted", "rejected"),
    [
        (INT, {"3": 3, "3.0": 3, "-007.00": -7}, ["2.5", "+3", " 3", "3.", "1e3"]),
        (INT, {"-2147483648": -(2**31)}, ["2147483648"]),
        (
            MONEY,
            {"1.230": Decimal("1.23"), "0" * 50 + "5": 5, "2." + "0" * 50: 2},
            ["1.234", "1000000", ".5", "5\n"],
        ),
        (RATE, {"9.9999": Decimal("9.9999")}, ["10", "0.12345"]),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01", "2024-02-29 10:00"],
        ),
    ],
)
def test_parse_value_rejects_malformed_or_lossy_input(spark, kind, accepted, rejected):
    actual = applied(
        spark,
        "string",
        [*accepted, *rejected],
        parsing.parse_value("x", kind, strict=False),
    )
    assert actual == [*accepted.values(), *[None] * len(rejected)]


def test_strict_date_parsing_raises_on_malformed_text_but_allows_null(spark):
    assert applied(spark, "string", ["2024-01-02", None], parsing.parse_date("x")) == [
        date(2024, 1, 2),
        None,
    ]
    with pytest.raises(PySparkException, match="not a valid date: 02/01/2024"):
        applied(spark, "string", ["02/01/2024"], parsing.parse_date("x"))
