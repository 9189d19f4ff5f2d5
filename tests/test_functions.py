"""Tests for row-level SQL expressions. All phone numbers and national IDs are synthetic."""

from datetime import date, datetime, timezone

import pytest

from samplekit.functions import arithmetic, attributes, dates, identifiers
from samplekit.functions.dates import Period
from samplekit.functions.sql import is_in, literal
from tests.support import frame, settings


def apply(spark, expression, data_type, values):
    """Evaluate a SQL expression for each value of column ``x``, preserving input order."""
    df = frame(spark, f"place int, x {data_type}", list(enumerate(values)))
    return [
        row.y for row in sorted(df.selectExpr("place", f"{expression} AS y").collect())
    ]


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "a\nb",
        "`;--",
        -3,
        0.1,
        1e-300,
        True,
        None,
    ]
    values.append(date(2026, 3, 1))
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_is_in_handles_null_and_empty_list(spark):
    assert apply(spark, is_in("x", [1, None]), "int", [1, 2, None]) == [
        True,
        False,
        True,
    ]
    assert apply(spark, is_in("x", []), "int", [1, None]) == [False, False]


def test_nik_requires_valid_day_and_month(spark):
    birthdays = [(day, month) for day in range(100) for month in (0, 1, 2, 12, 13)]
    niks = [f"123456{day:02d}{month:02d}900001" for day, month in birthdays]
    valid_days = {*range(1, 32), *range(41, 72)}
    expected = [day in valid_days and 1 <= month <= 12 for day, month in birthdays]
    assert apply(spark, identifiers.is_valid_nik("x"), "string", niks) == expected
    assert (
        apply(
            spark, f"{identifiers.nik_validation_status('x')} = 'valid'", "string", niks
        )
        == expected
    )


def test_malformed_nik_reports_first_validation_error(spark):
    status_by_nik = {
        None: "missing",
        "": "missing",
        "1234560101900001\n": "bad_length",
        "123456010190000\n": "not_digits",
        "１234560101900001": "not_digits",
        "1234563213900001": "bad_day",
        "1234560113900001": "bad_month",
    }
    assert apply(
        spark, identifiers.nik_validation_status("x"), "string", status_by_nik
    ) == list(status_by_nik.values())
    assert not any(apply(spark, identifiers.is_valid_nik("x"), "string", status_by_nik))


def test_brand_prefixes_do_not_overlap(spark):
    prefixes = [str(prefix) for prefix in range(62800, 62900)]
    predicates = [
        identifiers.has_brand_prefix("x", brand) for brand in identifiers.BRAND_PREFIXES
    ]
    n_brands = apply(
        spark,
        " + ".join(f"int({predicate})" for predicate in predicates),
        "string",
        prefixes,
    )
    assert (max(n_brands), sum(n_brands)) == (1, 12)


def test_parses_birth_date_and_sex_from_nik(spark):
    niks = [
        "0000004101250001",
        "0000003112260001",
        "0000006902000001",
        "0000002902990001",
    ]
    expected = [date(2025, 1, 1), date(1926, 12, 31), date(2000, 2, 29), None]
    assert apply(spark, identifiers.nik_birth_date("x"), "string", niks) == expected
    assert apply(spark, identifiers.nik_sex("x"), "string", niks) == [
        "F",
        "M",
        "F",
        "M",
    ]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_year(spark):
    age_expr = dates.completed_years("DATE'2000-02-29'", "x")
    assert apply(spark, age_expr, "date", [date(2026, 2, 28), date(2026, 3, 1)]) == [
        25,
        26,
    ]


def test_first_element_helpers_handle_nulls_and_exclusions(spark):
    arrays = [[], None, ["Others"], ["Others", None, "B", "A"], [None, "A"]]
    persona_expr = attributes.first_element_excluding("x", "Others")
    assert apply(spark, persona_expr, "array<string>", arrays) == [
        None,
        None,
        None,
        "B",
        "A",
    ]
    first_elements = apply(
        spark, attributes.first_element("x"), "array<string>", arrays
    )
    assert first_elements == [None, None, "Others", "Others", None]


def test_age_bin_boundaries(spark):
    label_by_age = {
        None: None,
        -1: "<18",
        17: "<18",
        18: "18-24",
        24: "18-24",
        54: "45-54",
        55: "55+",
    }
    bin_expr = attributes.bin_label("x", attributes.AGE_BINS)
    assert apply(spark, bin_expr, "int", label_by_age) == list(label_by_age.values())


def test_percentages_are_rounded_on_the_exact_quotient(spark):
    percent_expr = arithmetic.rounded_percent("x", "20000")
    assert apply(spark, percent_expr, "bigint", [0, 1, 201, 20000]) == [
        0.0,
        0.01,
        1.01,
        100.0,
    ]


def test_dates_and_periods_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc),
        datetime(2025, 1, 1, tzinfo=timezone.utc),
        datetime(2025, 12, 31, 23, 59, 59, 999999, timezone.utc),
        datetime(2026, 1, 1, tzinfo=timezone.utc),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        utc_dates = apply(spark, dates.utc_date("x"), "timestamp", timestamps)
        in_2025 = apply(
            spark, Period.parse("2025-01+12").contains("x"), "timestamp", timestamps
        )
    assert utc_dates == [timestamp.date() for timestamp in timestamps]
    assert in_2025 == [False, True, True, False]


def test_period_spans_whole_months():
    assert Period.parse("2025-04+12").end == date(2026, 4, 1)
    assert str(Period(date(2025, 12, 1), 1)) == "2025-12+1"
    with pytest.raises(ValueError):
        Period(date(2025, 4, 2), 12)
