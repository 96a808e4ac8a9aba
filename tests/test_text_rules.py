"""Golden cases for money, dates, running times, ids and numbers (hand-derived)."""

import datetime as dt

import pytest

from conftest import column_values
from reelsmith.functions import dates, durations, ids, money, numbers

NBSP = " "

BOX_OFFICE_CASES = [
    ("$21.5 million", 21_500_000.0),
    ("$1.25 billion", 1_250_000_000.0),
    ("$3 millon", 3_000_000.0),
    ("$3 MILLION", 3_000_000.0),
    ("$ 12,345,678", 12_345_678.0),
    ("$4 million (US)", 4_000_000.0),
    ("HK$20 million", 20_000_000.0),
    ("US$1.83 million", 1_830_000.0),
    ("$10–12 million", None),
    ("$10 million–$12 million", 10_000_000.0),
    ("$5 million (1998–99)", 5_000_000.0),
    ("$5 million (re-release)", 5_000_000.0),
    ("$4 [1] million", None),
    ("$1,234.56", 1_234.0),
    ("$1.234", 1.234),
    ("$1.234.567", None),
    ("$500", None),
    ("$5000000", None),
    ("$1,200 million", None),
    ("£3 million", None),
    (f"${NBSP}7{NBSP}million", 7_000_000.0),
    (None, None),
]


@pytest.mark.parametrize("text,expected", BOX_OFFICE_CASES)
def test_box_office_amounts(spark, text, expected):
    assert column_values(spark, [text], money.dollars) == [expected]


BUDGET_CASES = [
    ("$10–12 million", 12_000_000.0),
    ("$10 million–$12 million", 12_000_000.0),
    ("$5 million (1998–99)", None),
    ("$5 million (re-release)", 5_000_000.0),
    ("$4 [1] million", None),
    ("$26–34 million", 34_000_000.0),
]


@pytest.mark.parametrize("text,expected", BUDGET_CASES)
def test_budget_amounts_read_ranges_as_upper_end(spark, text, expected):
    assert column_values(spark, [text], lambda c: money.dollars(money.collapse_ranges(c))) == [expected]


def _budget_without_citations(c):
    return money.dollars(money.strip_citations(money.collapse_ranges(c)))


def test_citation_marks_are_removed_before_parsing(spark):
    texts = ["$4 [1] million", "$12 million[3]"]
    assert column_values(spark, texts, _budget_without_citations) == [4_000_000.0, 12_000_000.0]


DATE_CASES = [
    ("July 11, 1990", dt.date(1990, 7, 11)),
    ("1990-07-11", dt.date(1990, 7, 11)),
    ("1990/07/11", dt.date(1990, 7, 11)),
    ("July 1990", dt.date(1990, 7, 1)),
    ("11 July 1990", dt.date(1990, 7, 1)),
    ("1990", dt.date(1990, 1, 1)),
    ("July 4, 1990", dt.date(1990, 1, 1)),
    ("1990-07-04", dt.date(1990, 1, 1)),
    ("july 11, 1990", dt.date(1990, 1, 1)),
    ("March 15, 1991 (US) June 20, 1990 (UK)", dt.date(1991, 3, 15)),
    ("February 30, 1990", None),
    ("0000", None),
    (f"July{NBSP}11,{NBSP}1990", dt.date(1990, 7, 11)),
    ("TBA", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DATE_CASES)
def test_release_dates(spark, text, expected):
    assert column_values(spark, [text], dates.release_date) == [expected]


def test_date_shapes_ignoring_case(spark):
    matched = column_values(spark, ["july 11, 1990", "x 1990-07-11", "nothing"], lambda c: dates.date_match(c, True))
    assert matched == ["july 11, 1990", "1990-07-11", None]
    shapes = column_values(spark, ["july 11, 1990", "1990-07-11", "JULY 1990", "1990"], lambda c: dates.date_shape(c, True))
    assert shapes == [1, 2, 3, 4]


DURATION_CASES = [
    ("102 minutes", 102.0),
    ("102 min", 102.0),
    ("1 hour 30 minutes", 90.0),
    ("1h 30m", 90.0),
    ("2h", 120.0),
    ("1 hour, 30 minutes", 60.0),
    ("1.5 hours", 300.0),
    ("90–95 minutes", 95.0),
    ("90 Minutes", 0.0),
    ("unknown", 0.0),
    (f"78{NBSP}minutes", 78.0),
    (None, None),
]


@pytest.mark.parametrize("text,expected", DURATION_CASES)
def test_running_times(spark, text, expected):
    assert column_values(spark, [text], durations.minutes) == [expected]


def test_title_ids(spark):
    links = ["https://x/title/tt12345678/", "https://x/title/tt123/", "TT1234567", "a tt0000001 b tt0000002", None]
    assert column_values(spark, links, ids.title_id) == ["tt1234567", None, None, "tt0000001", None]


def test_lenient_numbers(spark):
    values = ["12", "-3.5", "1e3", "2.", ".5", " 12", "", "12d", "Infinity", "NaN", "abc", None]
    assert column_values(spark, values, numbers.lenient_double) == [
        12.0, -3.5, 1000.0, 2.0, 0.5, None, None, None, None, None, None, None
    ]
    assert column_values(spark, ["12", "12.0", "-4", "x", None], numbers.lenient_whole) == [12, None, -4, None, None]


def test_strict_number_checks(spark):
    assert column_values(spark, ["12", "-12", "+12", "1.5", " 1", None], numbers.is_signed_digits) == [
        True, True, False, False, False, False
    ]
    assert column_values(spark, ["1990-07-11", "1990-02-30", "1990-7-11", "x"], numbers.is_iso_date) == [
        True, False, False, False
    ]


def test_flags_treat_null_as_false(spark):
    assert column_values(spark, ["True", "False", "true", None], numbers.flag) == [True, False, False, False]


def test_epoch_seconds_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = column_values(spark, [0, 86_400 + 3_661], numbers.epoch_seconds_to_timestamp, schema="s long")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out == [dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 2, 1, 1, 1)]
