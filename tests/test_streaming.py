"""Tests that streaming output is independent of arrival order, batch size and restarts."""

import os
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from samplekit import limits
from samplekit.errors import ConflictError
from samplekit.plans.features import subscriber_features
from samplekit.sources.tables import StoredTable
from samplekit.streaming import replays
from samplekit.streaming.answers import stream_match_tracker
from samplekit.streaming.identities import (
    stream_standing_sample,
    stream_valid_identities,
)
from samplekit.streaming.usage import stream_daily_usage, stream_monthly_features
from tests.made_up import (
    MARCH,
    make_account,
    make_call_event,
    utc_datetime,
    number,
    person,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    crash_before_publishing,
    run_reference_query,
    query,
    records,
    settings,
    collect_sorted_tuples,
    write_warehouse,
)

STREAMED_TABLES = ("identity_a", "identity_b", "usage_events", "provider_returns")
OLD_MTIME = 1_000_000_000


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the optimised query plan of each write, keyed by table name."""
    plans = defaultdict(list)
    original_write = StoredTable._write

    def capture_plan_and_write(table, df, *args):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        plans[Path(table._folder.path).name].append(plan)
        return original_write(table, df, *args)

    monkeypatch.setattr(StoredTable, "_write", capture_plan_and_write)
    return plans


def run_with_crash_and_restart(spark, stream, data_dir, out, failing_table):
    """Run a stream over three micro-batches and return its output records.

    The second batch crashes before publishing and is replayed on restart. The third contains
    late-arriving files with very old modification times.
    """
    tables = generate_edge_case_tables()
    write_warehouse(
        data_dir, tables | {name: tables[name][0::3] for name in STREAMED_TABLES}
    )

    def add_batch_files(part):
        for name in STREAMED_TABLES:
            add_file(data_dir, name, tables[name][part::3])

    add_batch_files(1)
    with crash_before_publishing(f"{failing_table}/versions/00000002.json"):
        stream(spark, data_dir, files_per_batch=1, output_dir=out)
    stream(spark, data_dir, files_per_batch=1, output_dir=out)
    add_batch_files(2)
    for late_file in data_dir.glob("*/part-002.parquet"):
        os.utime(late_file, (OLD_MTIME, OLD_MTIME))
    return records(stream(spark, data_dir, output_dir=out))


@pytest.mark.parametrize(
    ("stream", "crash_at"),
    [
        (stream_valid_identities, "identities"),
        (stream_daily_usage, "daily_usage"),
        (stream_monthly_features, "seen_events"),
        (stream_monthly_features, "monthly_features"),
        (stream_match_tracker, "tracker"),
    ],
)
def test_output_matches_batch_reference_after_restart(
    spark, tmp_path, out, stream, crash_at
):
    actual = run_with_crash_and_restart(spark, stream, tmp_path / "data", out, crash_at)
    assert_same_rows(actual, run_reference_query(tmp_path / "data", stream.__name__))


def test_batch_replay_is_idempotent_for_totals_and_quarantine(spark, tmp_path, out):
    data_dir = tmp_path / "data"
    totals = run_with_crash_and_restart(
        spark, stream_daily_usage, data_dir, out, "seen_events"
    )
    assert_same_rows(totals, run_reference_query(data_dir, "stream_daily_usage"))
    expected = query(
        data_dir, "SELECT DISTINCT * FROM usage_events WHERE event_ts IS NULL"
    )
    assert_same_rows(
        records(StoredTable(spark, f"{out}/quarantine").read()), expected.to_pylist()
    )


def test_rare_null_timestamps_are_quarantined_without_extra_scan(
    spark, tmp_path, out, write_plans
):
    valid = [make_call_event(n, n % 7, utc_datetime(3, 1 + n % 2)) for n in range(1000)]
    ts_only = (-1, None, utc_datetime(3, 1), *[None] * 7)
    id_only = (-2, *[None] * 9)
    null_ts = [
        (n, number(1), None, utc_datetime(3, 1), "voice", 5, *[None] * 4)
        for n in (-3, -4, -5)
    ]
    write_warehouse(
        tmp_path,
        {"usage_events": [*valid[:600], ts_only, id_only, id_only, *null_ts[:2]]},
    )
    add_file(tmp_path, "usage_events", [*valid[400:], id_only, *null_ts[1:] * 3])

    with settings(spark, {limits.DEDUP_FILTER_MIN_BYTES: "0"}):
        with crash_before_publishing("quarantine/versions/00000002.json"):
            stream_daily_usage(spark, tmp_path, files_per_batch=1, output_dir=out)
        totals = records(
            stream_daily_usage(spark, tmp_path, files_per_batch=1, output_dir=out)
        )

    assert_same_rows(totals, run_reference_query(tmp_path, "stream_daily_usage"))
    expected = query(
        tmp_path, "SELECT DISTINCT * FROM usage_events WHERE event_ts IS NULL"
    )
    assert_same_rows(
        records(StoredTable(spark, f"{out}/quarantine").read()), expected.to_pylist()
    )
    assert ["InMemoryRelation" in plan for plan in write_plans["quarantine"]] == [
        False
    ] * 3


def test_frequent_null_timestamps_are_quarantined_without_shuffle(
    spark, tmp_path, out, write_plans
):
    events = [
        make_call_event(n, 1, utc_datetime(3, 1) if n % 5 else None) for n in range(100)
    ]
    add_file(tmp_path, "usage_events", events)
    with settings(spark, {limits.DEDUP_FILTER_MIN_BYTES: "0"}):
        (totals,) = records(stream_daily_usage(spark, tmp_path, output_dir=out))
    assert (
        totals["n_events"],
        StoredTable(spark, f"{out}/quarantine").read().count(),
    ) == (80, 20)
    (plan,) = write_plans["quarantine"]
    assert "InMemoryRelation" in plan and "Aggregate" not in plan


def test_backlog_is_processed_in_bounded_batches(spark, odd_dir, out):
    with settings(
        spark, {limits.BYTES_PER_BATCH: "1", limits.DEDUP_FILTER_MIN_BYTES: "0"}
    ):
        totals = records(stream_daily_usage(spark, odd_dir, output_dir=out))
    assert_same_rows(totals, run_reference_query(odd_dir, "stream_daily_usage"))
    assert StoredTable(spark, f"{out}/daily_usage").notes["batch_id"] == 1


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (stream_valid_identities, "identities"),
        (stream_monthly_features, "monthly_features"),
    ],
)
def test_large_table_is_rewritten_at_most_twice_per_run(
    spark, tmp_path, out, stream, table
):
    data_dir = tmp_path / "data"
    tables = generate_edge_case_tables()
    write_warehouse(data_dir, {"subscriber_accounts": tables["subscriber_accounts"]})
    for parts in ([0, 1, 2], [3, 4]):
        for part, name in product(parts, STREAMED_TABLES):
            add_file(data_dir, name, tables[name][part::5])
        result_df = stream(spark, data_dir, files_per_batch=1, output_dir=out)
    assert_same_rows(records(result_df), run_reference_query(data_dir, stream.__name__))
    assert len(list(Path(out, table).glob("versions/0*.json"))) == 4


def test_monthly_totals_are_reaggregated_only_with_stored_rows(
    spark, tmp_path, out, write_plans
):
    ts = utc_datetime(3, 1)
    null_usage = (-1, number(2), ts, ts, *[None] * 6)
    null_msisdn = (-2, None, ts, ts, *[None] * 6)
    edge_cases = [
        null_usage,
        null_usage,
        null_msisdn,
        make_call_event(-3, 1, None),
        make_call_event(-4, 99, ts),
    ]
    accounts = [make_account(1), make_account(1), make_account(2)]
    write_warehouse(
        tmp_path, {"subscriber_accounts": accounts, "usage_events": edge_cases}
    )
    for n in (1, 2):
        add_file(
            tmp_path,
            "usage_events",
            [*edge_cases, make_call_event(n, 1, ts), make_call_event(10 + n, 2, ts)],
        )

    monthly_df = stream_monthly_features(
        spark, tmp_path, files_per_batch=1, output_dir=out
    )

    assert collect_sorted_tuples(monthly_df) == [
        (number(n), MARCH, 200, 0, 0, 0, 0, 0) for n in (1, 2)
    ]
    first_plan, _ = write_plans["monthly_features"]
    plans = [first_plan, *write_plans["monthly_features_staged"]]
    assert [plan.count("sum(spend#") for plan in plans] == [1, 1, 1]


def test_each_batch_appends_only_its_own_ids_to_dedup_state(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(replays, "MAX_PIECES_PER_MONTH", 4)
    for batch in range(6):
        ids = [0, *range(640 * batch, 640 * (batch + 1))]
        add_file(
            tmp_path,
            "usage_events",
            [make_call_event(n, 1, utc_datetime(3, 1)) for n in ids],
        )
    stream_daily_usage(spark, tmp_path, files_per_batch=1, output_dir=out)
    write_dirs = Path(out).glob("seen_events/data/*")
    # Each batch writes ten ID blocks, plus one for the replayed ID after the first batch.
    # The month partition is compacted once.
    assert sorted(pq.read_table(path).num_rows for path in write_dirs) == [
        10,
        *[11] * 5,
        60,
    ]
    assert len(StoredTable(spark, f"{out}/seen_events").folders) == 1

    add_file(
        tmp_path,
        "usage_events",
        [make_call_event(n, 1, utc_datetime(3, 1)) for n in (7, 2000, 9000)],
    )
    (totals,) = records(stream_daily_usage(spark, tmp_path, output_dir=out))
    assert totals["n_events"] == 6 * 640 + 1


def test_features_roll_up_from_monthly_table_without_raw_events(
    spark, odd_dir, tmp_path, out
):
    stream_monthly_features(spark, odd_dir, output_dir=out)
    add_file(
        tmp_path,
        "subscriber_accounts",
        generate_edge_case_tables()["subscriber_accounts"],
    )
    features_df = subscriber_features(
        spark, tmp_path, monthly_path=f"{out}/monthly_features"
    )
    assert_same_rows(
        records(features_df), run_reference_query(odd_dir, "subscriber_features")
    )


def test_standing_sample_has_up_to_fifty_valid_msisdns_per_prefix(spark, any_dir):
    brands = {
        row["msisdn"]: row["brand"]
        for row in run_reference_query(any_dir, "valid_identities")
    }
    sample = records(stream_standing_sample(spark, any_dir))
    prefix_counts = Counter(msisdn[:5] for msisdn in brands)
    slots = [
        (prefix, n + 1)
        for prefix, size in prefix_counts.items()
        for n in range(min(size, 50))
    ]
    assert sorted((row["prefix"], row["slot"]) for row in sample) == sorted(slots)
    assert len({row["msisdn"] for row in sample}) == len(sample)
    for row in sample:
        assert (row["brand"], row["prefix"]) == (
            brands[row["msisdn"]],
            row["msisdn"][:5],
        )


def test_standing_sample_is_independent_of_batching(spark, odd_dir, tmp_path, out):
    sample = run_with_crash_and_restart(
        spark, stream_standing_sample, tmp_path / "data", out, "sample"
    )
    assert_same_rows(sample, records(stream_standing_sample(spark, odd_dir)))
    with pytest.raises(ConflictError):
        stream_standing_sample(spark, tmp_path / "data", seed="another", output_dir=out)


def test_later_msisdns_evict_sampled_rows_when_prefix_is_full(spark, odd_dir):
    single_batch = records(stream_standing_sample(spark, odd_dir, per_prefix=20))
    multi_batch = records(
        stream_standing_sample(spark, odd_dir, per_prefix=20, files_per_batch=1)
    )
    assert_same_rows(multi_batch, single_batch)


def test_standing_sample_supports_large_sample_sizes(spark, tmp_path):
    rows = [(MARCH, number(n), person(n)) for n in range(8000)]
    data_dir = write_warehouse(tmp_path, {"identity_a": rows}, n_files=2)
    sample = records(
        stream_standing_sample(spark, data_dir, per_prefix=5000, files_per_batch=1)
    )
    assert sorted(row["slot"] for row in sample) == list(range(1, 5001))
    assert len({row["msisdn"] for row in sample}) == 5000


def test_tracker_lists_every_wave_before_any_file_arrives(spark, tmp_path):
    add_file(tmp_path, "stored_sample", generate_edge_case_tables()["stored_sample"])
    Path(tmp_path, "provider_returns.parquet").mkdir()
    tracker = records(stream_match_tracker(spark, tmp_path))
    assert {row["wave"]: row["n_answered"] for row in tracker} == {
        1: 0,
        2: 0,
        3: 0,
        4: 0,
    }
