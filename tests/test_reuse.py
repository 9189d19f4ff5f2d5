"""Test that jobs sharing a reuse directory materialise their common inputs only once."""

from datetime import date

import pytest

from samplekit import limits
from samplekit.errors import ConflictError
from samplekit.models.baseline import model_validation_by_segment
from samplekit.plans.features import subscriber_features
from samplekit.plans.frame import sampling_frame, valid_identities
from samplekit.plans.privacy import handoff_checklist
from samplekit.plans.quotas import stratum_quotas
from samplekit.plans.sample_quality import sample_eligibility_recheck
from samplekit.plans.usage import feature_window_drift
from samplekit.sources.reuse import REUSE_DIR_SETTING
from samplekit.sources.warehouse import Warehouse
from tests.made_up import answer, profile, sampled, make_subscriber_tables
from tests.support import (
    add_file,
    assert_same_rows,
    run_reference_query,
    records,
    settings,
    collect_sorted_tuples,
    write_warehouse,
)


@pytest.fixture(autouse=True)
def reuse_dir(spark, tmp_path):
    with settings(spark, {REUSE_DIR_SETTING: str(tmp_path / "reuse")}):
        yield


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (sampling_frame, stratum_quotas),
        (subscriber_features, subscriber_features),
        (feature_window_drift, feature_window_drift),
    ],
)
def test_cache_hit_skips_source_reads(spark, odd_dir, monkeypatch, first, second):
    first(spark, odd_dir)
    monkeypatch.delattr(Warehouse, "read")
    assert_same_rows(
        records(second(spark, odd_dir)), run_reference_query(odd_dir, second.__name__)
    )


def test_different_options_are_cached_separately(spark, odd_dir):
    count_since_march = valid_identities(spark, odd_dir).count()
    assert (
        0
        < valid_identities(spark, odd_dir, since=date(2026, 4, 1)).count()
        < count_since_march
    )


def test_job_on_subset_does_not_cache_partial_table(spark, odd_dir):
    sample_eligibility_recheck(spark, odd_dir)
    model_validation_by_segment(spark, odd_dir)
    assert_same_rows(
        records(sampling_frame(spark, odd_dir)),
        run_reference_query(odd_dir, "sampling_frame"),
    )


def test_cached_table_from_different_sources_raises_conflict(spark, odd_dir, empty_dir):
    valid_identities(spark, odd_dir)
    with pytest.raises(ConflictError):
        valid_identities(spark, empty_dir)


def test_jobs_read_same_data_regardless_of_broadcast_limit(spark, tmp_path):
    line_ids = range(1, 6)
    sample_tables = {
        "stored_sample": [sampled(n, 1) for n in line_ids],
        "provider_returns": [answer(n, n, 100 * n) for n in line_ids],
    }
    data_dir = write_warehouse(
        tmp_path / "data", make_subscriber_tables(line_ids) | sample_tables
    )
    sampling_frame(spark, data_dir)
    add_file(
        data_dir, "subscriber_profile", [profile(5, age=16, month=date(2026, 4, 1))]
    )

    jobs = (handoff_checklist, sample_eligibility_recheck, model_validation_by_segment)
    results = []
    for limit in ("0", "500000"):
        with settings(spark, {limits.BROADCAST_ROWS: limit}):
            results.append(
                [collect_sorted_tuples(job(spark, data_dir)) for job in jobs]
            )
    assert results[0] == results[1]
    checklist, issues, segments = results[0]
    assert not any(row[-1] for row in checklist) and [row[2] for row in issues] == [
        "minor"
    ]
    assert segments[0][:2] == ("age_bin", "35-44")
