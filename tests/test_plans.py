"""Test the query plan properties that jobs need to scale to large inputs."""

import re

import pytest

from samplekit import limits
from samplekit.cli import get_all_jobs
from samplekit.operators import copies, profiles
from samplekit.plans import features, frame, representativeness, source_audits, usage
from samplekit.sources.warehouse import MONTHLY_PATH_SETTING, Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import add_file, assert_same_rows, records, settings


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns the executed plan, with automatic broadcast joins disabled."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, spark_conf):
        yield get_final_plan


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def shuffle_keys(plan):
    keys = re.findall(r"- Exchange hashpartitioning\((.*?), \d+\)", plan)
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def test_sampling_frame_shuffles_each_source_once(spark, small_dir, plan_of):
    plan = plan_of(frame.sampling_frame(spark, small_dir))
    assert shuffle_keys(plan) == ["geohash_6", "msisdn", "msisdn", "msisdn"]
    (scan,) = find_file_scans(plan, "identity_a")
    assert (
        "GreaterThanOrEqual(dt_id,2026-03-01)" in scan
        and "StringStartsWith(msisdn" in scan
    )


def test_lookup_above_row_limit_is_not_broadcast(spark, small_dir, plan_of):
    with settings(spark, {limits.BROADCAST_ROWS: "1000"}):
        plan = plan_of(frame.base_profile(spark, small_dir))
    assert re.search(r"SortMergeJoin \[geohash_6#\d+, _shard", plan)


def test_key_check_shuffles_full_rows_only_for_candidate_duplicates(
    spark, small_dir, plan_of
):
    plan = plan_of(source_audits.source_key_precheck(spark, small_dir))
    (scan,) = find_file_scans(plan, "subscriber_profile")
    above_scan = plan[: plan.index(scan)]
    before_shuffle = above_scan[above_scan.rindex("- Exchange ") :]
    assert re.search(r"BroadcastHashJoin .*LeftSemi.*_mask", before_shuffle)


def test_key_check_skips_filter_when_no_keys_or_all_keys_are_duplicated(spark, plan_of):
    df = spark.range(100)
    assert "Range (" not in plan_of(profiles.key_uniqueness(df, ["id"]))
    assert "Broadcast" not in plan_of(profiles.key_uniqueness(df.union(df), ["id"]))


def test_features_use_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    (scan,) = find_file_scans(
        plan_of(features.base_features(Warehouse(spark, small_dir))), "usage_events"
    )
    assert "GreaterThanOrEqual(event_ts" in scan and "LessThan(event_ts" in scan
    assert not any(
        f"{column}:" in scan for column in ("note", "country", "received_ts")
    )


def test_large_input_shuffles_only_candidate_duplicates_by_id(
    spark, small_dir, plan_of
):
    with settings(spark, {limits.DEDUP_FILTER_MIN_BYTES: "0"}):
        plan = plan_of(features.base_features(Warehouse(spark, small_dir)))
    (id_shuffle,) = re.finditer(r"Exchange hashpartitioning\(.*event_id", plan)
    assert re.search(
        r"Filter .*_suspects", plan[id_shuffle.end() :].split("FileScan")[0]
    )
    for scan in find_file_scans(plan, "usage_events"):
        assert "GreaterThanOrEqual(event_ts" in scan and "note:" not in scan


@pytest.mark.parametrize(
    "job", [usage.topup_patterns, usage.roaming_trips, usage.monthly_arpu]
)
def test_events_are_scanned_once_and_partitioned_by_id(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    (scan,) = find_file_scans(plan, "usage_events")
    above_scan = plan[: plan.index(scan)]
    (first_shuffle,) = shuffle_keys(above_scan[above_scan.rindex("- Exchange ") :])
    assert "event_id" in first_shuffle.split(", ")


def test_id_scan_is_skipped_when_input_exceeds_filter_capacity(
    spark, small_dir, monkeypatch
):
    monkeypatch.delattr(copies, "id_masks")
    with settings(
        spark, {limits.DEDUP_FILTER_MIN_BYTES: "0", limits.DEDUP_FILTER_ROWS: "2"}
    ):
        assert features.base_features(Warehouse(spark, small_dir)).count() > 0


@pytest.fixture(scope="module")
def eventless_dir(spark, odd_dir, tmp_path_factory):
    """Write the edge-case tables with monthly aggregates in place of the usage events."""
    data_dir = tmp_path_factory.mktemp("eventless")
    features.monthly_usage(spark, odd_dir, output_dir=str(data_dir))
    for table, rows in generate_edge_case_tables().items():
        if table != "usage_events":
            add_file(data_dir, table, rows)
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "eligible_universe",
        "feature_window_drift",
        "income_train_and_score",
        "label_aligned_features",
        "monthly_arpu",
        "subscriber_features",
        "training_table",
        "usage_tier_sample",
        "validation_sampling_run",
    ],
)
def test_monthly_aggregates_give_same_results_as_raw_events(
    spark, odd_dir, eventless_dir, name
):
    job = get_all_jobs()[name]
    with settings(spark, {MONTHLY_PATH_SETTING: f"{eventless_dir}/monthly_usage"}):
        result = records(job(spark, eventless_dir))
    assert_same_rows(result, records(job(spark, odd_dir)))


def test_topup_patterns_uses_six_shuffles(spark, small_dir, plan_of):
    assert len(shuffle_keys(plan_of(usage.topup_patterns(spark, small_dir)))) == 6


def test_all_dimensions_are_profiled_in_one_scan(spark, small_dir, plan_of):
    plan = plan_of(representativeness.distribution_profile(spark, small_dir))
    assert (
        sum("province:" in scan for scan in find_file_scans(plan, "stored_sample")) == 1
    )
    assert "Join" not in plan
