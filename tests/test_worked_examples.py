"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

from datetime import date
from math import log, sqrt

import pytest

from samplekit.cli import get_all_jobs
from tests.made_up import (
    MARCH,
    make_account,
    answer,
    make_call_event,
    utc_datetime,
    number,
    person,
    profile,
    sampled,
)
from tests.support import collect_sorted_tuples, write_warehouse

JOBS = get_all_jobs()
MARCH_2 = date(2026, 3, 2)
APRIL = date(2026, 4, 1)
SOUTH = {"district": "Hill", "province": "South"}


def assert_result(spark, data_dir, job, predicate, expected, **options):
    actual = collect_sorted_tuples(
        JOBS[job](spark, data_dir, **options).filter(predicate)
    )
    assert actual == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]


@pytest.fixture(scope="module")
def dirty_dir(tmp_path_factory):
    """Create a warehouse with data quality issues.

    MSISDN 1 changes NIK and maps to a geohash with two conflicting tiers. MSISDN 2 has a
    malformed NIK and missing profile values.
    """
    tables = {
        "identity_a": [
            *[(MARCH, number(1), person(1))] * 2,
            (MARCH_2, number(1), person(2)),
            (MARCH_2, number(2), "123"),
            (MARCH_2, number(2), person(3)),
            (MARCH_2, None, ""),
        ],
        "identity_b": [(MARCH, number(1), "0123450113900001")],
        "subscriber_profile": [
            profile(1, geohash="aaaaaaxx"),
            profile(1, geohash="aaaaaaxx", tier=None, month=APRIL),
            profile(2, geohash="bb", tier=None, district=" ", age=None),
        ],
        "subscriber_ses": [(number(1), "C", MARCH), (number(1), "C", APRIL)],
        "geohash_tier": [("aaaaaa", "Lower Med"), ("aaaaaa", "Upper Med")],
    }
    return write_warehouse(tmp_path_factory.mktemp("dirty"), tables)


SOURCE_AUDITS = {
    ("source_key_precheck", "true"): [
        ("geohash_tier", 2, 0, 1, 1, 1, False),
        ("identity_a", 6, 1, 3, 2, 1, False),
        ("identity_b", 1, 0, 1, 0, 0, True),
        ("subscriber_profile", 3, 0, 3, 0, 0, True),
        ("subscriber_ses", 2, 0, 2, 0, 0, True),
    ],
    ("nik_format_audit", "true"): [
        ("identity_a", MARCH, "valid", 2, 1, 100.0),
        ("identity_a", MARCH_2, "bad_length", 1, 1, 25.0),
        ("identity_a", MARCH_2, "missing", 1, 0, 25.0),
        ("identity_a", MARCH_2, "valid", 2, 2, 50.0),
        ("identity_b", MARCH, "bad_month", 1, 1, 100.0),
    ],
    ("brand_prefix_audit", "true"): [
        ("identity_a", "62814", "brand_a", True, 5, 2, 1),
        ("identity_a", None, None, False, 1, 0, 0),
        ("identity_b", "62814", "brand_a", False, 1, 1, 1),
    ],
    # Join fan-out for MSISDN 1: 2 profile rows x 2 geohash rows x 2 SES rows.
    ("snapshot_fanout_audit", "true"): [("brand_a", 1, 1, 0), ("brand_a", 8, 1, 7)],
    ("tier_fallback_coverage", "true"): [
        ("brand_a", MARCH, "direct", 1, 1, 1),
        ("brand_a", MARCH, "no_geohash", 1, 0, 0),
        ("brand_a", APRIL, "lookup", 1, 0, 0),
    ],
    ("profile_missing_rates", "NOT passed"): [
        (MARCH, "age", 2, 1, 0, 50.0, False),
        (MARCH, "kabupaten", 2, 0, 1, 50.0, False),
        (MARCH, "neighborhood_tier", 2, 1, 0, 50.0, False),
        (APRIL, "neighborhood_tier", 1, 1, 0, 100.0, False),
    ],
    ("stale_nik_picks", "true"): [
        (number(1), "brand_a", person(1), person(2), MARCH, MARCH_2, 2)
    ],
}


@pytest.mark.parametrize(("job", "where"), SOURCE_AUDITS)
def test_source_audit(spark, dirty_dir, job, where):
    assert_result(spark, dirty_dir, job, where, SOURCE_AUDITS[job, where])


@pytest.fixture(scope="module")
def village_dir(tmp_path_factory):
    """Create a warehouse with four MSISDNs in North (SES C) and two in South (SES D).

    MSISDNs 4 and 5 share a NIK. Wave 1 contains MSISDNs 1 to 3, and wave 2 contains 3 and 6.
    NIKs 1 and 2 have incomes of 100 and 300.
    """
    spending = {1: 120, 2: 240, 3: 360, 6: 12_000}
    tables = {
        "identity_a": [
            (MARCH, number(n), person(4 if n == 5 else n)) for n in range(1, 7)
        ],
        "subscriber_profile": [
            *map(profile, range(1, 5)),
            profile(5, province="South"),
            profile(6, age=40, **SOUTH),
        ],
        "subscriber_ses": [(number(n), "CD"[n > 4], MARCH) for n in range(1, 7)],
        "subscriber_accounts": [make_account(n, date(2020, 1, n)) for n in range(1, 7)],
        "usage_events": [
            make_call_event(n, n, utc_datetime(6, 1, 2025), amount)
            for n, amount in spending.items()
        ],
        "stored_sample": [
            *(sampled(n, 1) for n in (1, 2, 3)),
            sampled(3, 2),
            *[sampled(6, 2, ses="D", **SOUTH)] * 2,
        ],
        "provider_returns": [
            answer(1, 1, 100),
            answer(2, 2, 300, utc_datetime(1, 21)),
            answer(3, 3, None, status="not_found"),
            answer(4, 9, None),
        ],
        "quota_targets": [("35-44", "C", 1, 70), ("35-44", "D", 0, None)],
    }
    return write_warehouse(tmp_path_factory.mktemp("village"), tables)


BY_PROVINCE = "dimension = 'province'"
BORN = date(1990, 1, 1)
# Means of log(1 + monthly revenue). The log arguments are 11 and 21 for labelled subscribers,
# and 31 and 1001 for unlabelled subscribers.
LOG_MEANS = (log(11 * 21) / 2, log(31 * 1001) / 2)
POOLED_SPREAD = sqrt((log(21 / 11) ** 2 + log(1001 / 31) ** 2) / 4)

REPORTS = {
    ("shared_nik_lines", "true"): [(person(4), 2, 1, number(4), 2, 2, False)],
    ("nik_age_consistency", f"msisdn >= '{number(5)}'"): [
        (number(5), "M", BORN, 36, 36, "ok"),
        (number(6), "M", BORN, 36, 40, "mismatch"),
    ],
    ("district_province_conflicts", "true"): [
        (number(5), "Port", "South", "North", 0.8)
    ],
    # Two MSISDNs are sampled: quota allocation takes both from SES C, while largest-remainder
    # allocation takes one from each SES category.
    ("strategy_comparison", "true"): [
        ("quota", 2, 70.0, 100 / 70, 2 / 3),
        ("random", 2, 60.0, 100 / 60, 1.0),
        ("stratified", 2, 55.0, 100 / 55, 1 / 2 + 1 / 3),
    ],
    ("duplicate_subscribers", "id_kind = 'nik'"): [
        ("nik", person(3), 2, 2, 2, 1, 1, False),
        ("nik", person(6), 2, 1, 1, 2, 1, True),
    ],
    ("sample_outliers", "true"): [(number(6), "spend", 12_000, 120, 360, "high")],
    ("sample_vs_base", f"{BY_PROVINCE} AND wave = 1"): [
        (1, "province", "North", 3, 4, 100.0, 200 / 3, 100 / 3),
        (1, "province", "South", 0, 2, 0.0, 100 / 3, -100 / 3),
    ],
    # Expected counts are 2 and 1 in the first wave, and 4/3 and 2/3 in the second.
    ("representativeness_scores", BY_PROVINCE): [
        (1, "brand_a", "province", 3, 2, 1, 1 / 2 + 1, 2 / 6),
        (2, "brand_a", "province", 2, 2, 0, 1 / 12 + 1 / 6, 1 / 6),
    ],
    ("coverage_gaps", "depth IN (0, 2)"): [
        (0, None, None, None, 6, 4, 2, "covered"),
        (2, "brand_a", "North", None, 4, 3, 2, "covered"),
        (2, "brand_a", "South", None, 2, 1, 0, "unlabelled"),
    ],
    ("sample_weights", "true"): [
        *((number(n), "brand_a", "35-44", "C", 4, 3, 4 / 3, 8 / 9) for n in (1, 2, 3)),
        (number(6), "brand_a", "35-44", "D", 2, 1, 2.0, 4 / 3),
    ],
    ("handoff_anonymity_audit", "field_set = 1"): [
        (1, 1, 3, 1, 3, 0, 3),
        (2, 1, 2, 2, 1, 2, 2),
    ],
    ("match_rate_by_segment", "dimension = 'all'"): [
        (1, "all", "all", 3, 2, 2 / 3, False),
        (2, "all", "all", 2, 0, 0.0, True),
        (None, "all", "all", 4, 2, 0.5, False),
    ],
    ("return_reconciliation", "true"): [
        (person(1), date(2026, 1, 1), date(2026, 1, 11), 10, 1, "matched"),
        (person(2), date(2026, 1, 1), date(2026, 1, 21), 20, 1, "matched"),
        (person(3), date(2026, 1, 1), date(2026, 1, 11), 10, 1, "not_matched"),
        (person(6), date(2026, 1, 2), None, None, 0, "unanswered"),
        (person(9), None, date(2026, 1, 11), None, 1, "unsolicited"),
    ],
    ("provider_turnaround", "true"): [(1, 10, 2, 2, 3, 2 / 3), (1, 20, 1, 3, 3, 1.0)],
    ("label_target_progress", "true"): [("brand_a", 4, 2, 24_998, 49_996)],
    ("labelled_sample_balance", BY_PROVINCE): [
        ("province", "North", 4, 3, 2, 200 / 3, 75.0, 100.0, 25 / 3, 25.0),
        ("province", "South", 2, 1, 0, 100 / 3, 25.0, 0.0, -25 / 3, -25.0),
    ],
    ("label_coverage_bias", "feature = 'arpu'"): [
        ("arpu", 2, 2, *LOG_MEANS, (LOG_MEANS[0] - LOG_MEANS[1]) / POOLED_SPREAD)
    ],
    # Half of the stratum is labelled, with a sample variance of 20,000.
    ("weighted_income_estimate", "true"): [
        ("North", 4, 2, 200.0, sqrt(0.5 * 20_000 / 2), 200.0)
    ],
    ("feature_income_correlation", "pearson IS NOT NULL"): [
        ("annual_income", "arpu", 2, 1.0, 1.0),
        ("annual_income", "tenure_days", 2, -1.0, -1.0),
        ("arpu", "tenure_days", 2, -1.0, -1.0),
    ],
    ("income_by_segment", BY_PROVINCE): [
        ("province", "North", 2, 200.0, 100, 100, 300, 300)
    ],
}


@pytest.mark.parametrize(("job", "where"), REPORTS)
def test_report(spark, village_dir, job, where):
    assert_result(spark, village_dir, job, where, REPORTS[job, where])


def test_delivery_specification_matches_delivered_fields(spark, village_dir):
    nik_description = "national id in clear, the key on which the provider matches"
    expected = [
        (2, "kabupaten", 2, 0, 2, 4, False, "district, for information", False),
        (2, "nik", 2, 0, 2, 16, False, nik_description, True),
    ]
    fields = ["nik", "kabupaten"]
    assert_result(
        spark,
        village_dir,
        "delivery_specification",
        "wave = 2",
        expected,
        fields=fields,
    )


def test_income_label_jumps_flags_only_high_or_low_outlier_year(spark, tmp_path):
    incomes = {
        1: [60, 6, 62],
        2: [50, 52, 540],
        3: [7, 70],
        4: [650, 65],
        5: [40, 160],
        6: [9000],
    }
    provider_returns = [
        answer(10 * n + year % 10, n, income, year=year)
        for n, yearly_incomes in incomes.items()
        for year, income in enumerate(yearly_incomes, 2023)
    ]
    expected = [
        (person(1), 2024, 6, 60, 0.1, True),
        (person(2), 2025, 540, 52, 540 / 52, True),
        (person(3), 2023, 7, 70, 0.1, True),
        (person(4), 2023, 650, 65, 10.0, True),
    ]
    data_dir = write_warehouse(tmp_path, {"provider_returns": provider_returns})
    assert_result(spark, data_dir, "income_label_jumps", "suspect", expected)
