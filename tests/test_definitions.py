"""Tests that every job with a reference SQL query matches its columns, types and rows."""

import pytest

from samplekit import limits
from samplekit.cli import get_all_jobs
from samplekit.definitions import list_query_names, load_query
from tests.support import assert_same_rows, query, settings

JOBS = get_all_jobs()
DEFINED_JOBS = [name for name in list_query_names() if name in JOBS]


def assert_matches_definition(spark, data_dir, name):
    actual = JOBS[name](spark, data_dir).toArrow()
    expected = query(data_dir, load_query(name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return len(actual)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_matches_reference_on_typical_data(spark, small_dir, name):
    assert assert_matches_definition(spark, small_dir, name) > 0


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_matches_reference_on_sharded_edge_cases_in_non_utc_zone(
    spark, odd_dir, as_if_large, name
):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        assert assert_matches_definition(spark, odd_dir, name) > 0


@pytest.mark.parametrize(
    "name",
    [
        "eligible_universe",
        "feature_window_drift",
        "label_aligned_features",
        "monthly_arpu",
        "stream_daily_usage",
        "stream_monthly_features",
        "subscriber_features",
        "training_table",
    ],
)
def test_matches_reference_on_edge_cases_with_dedup_filter(spark, odd_dir, name):
    with settings(spark, {limits.DEDUP_FILTER_MIN_BYTES: "0"}):
        assert assert_matches_definition(spark, odd_dir, name) > 0


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_matches_reference_on_empty_tables(spark, empty_dir, name):
    assert_matches_definition(spark, empty_dir, name)
