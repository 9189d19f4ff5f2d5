"""Tests for incremental batch jobs. All phone numbers, IDs and incomes are synthetic."""

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import udf

from samplekit.errors import SourceError
from samplekit.plans.holders import line_holder_history
from samplekit.plans.intake import latest_ses_merge, source_intake
from samplekit.plans.provider_files import (
    label_table_upsert,
    provider_return_ingest,
    pseudonym_relink,
)
from samplekit.sources.inbox import read_lines
from samplekit.sources.tables import StoredTable
from samplekit.sources.warehouse import Warehouse
from tests.made_up import utc_datetime, number, person
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    crash_before_publishing,
    run_reference_query,
    read_audit_entries,
    records,
    settings,
    collect_sorted_tuples,
    write_warehouse,
)

NIK = "0123450101900001"


def test_intake_preserves_all_rows_and_values(spark, odd_dir, out):
    source_intake(spark, odd_dir, output_dir=out)
    source_df = Warehouse(spark, odd_dir).read("subscriber_profile")
    loaded_rows, quarantined_rows = (
        records(StoredTable(spark, f"{out}/{output}/subscriber_profile").read())
        for output in ("loaded", "quarantine")
    )
    assert loaded_rows and quarantined_rows
    assert sorted(map(repr, loaded_rows + quarantined_rows)) == sorted(
        map(repr, records(source_df))
    )


def test_reloading_a_date_overwrites_only_that_date(spark, empty_dir, tmp_path, out):
    first_date = date(2026, 3, 1)
    second_date = date(2026, 3, 2)
    rows = [
        (first_date, "6281400000001", NIK),
        (first_date, None, NIK),
        (second_date, "0814", NIK),
    ]
    source_intake(
        spark, write_warehouse(tmp_path / "a", {"identity_a": rows}), output_dir=out
    )
    corrected_rows = [
        (day, f"628140000000{n}", NIK)
        for day in (first_date, second_date)
        for n in (1, 1, 2)
    ]
    data_dir = write_warehouse(tmp_path / "b", {"identity_a": corrected_rows})
    counts_df = source_intake(spark, data_dir, only_date=first_date, output_dir=out)
    assert collect_sorted_tuples(counts_df) == [
        ("identity_a", first_date, 3, 0, 2),
        ("identity_a", second_date, 0, 1, 0),
    ]
    counts_df = source_intake(spark, empty_dir, only_date=second_date, output_dir=out)
    assert collect_sorted_tuples(counts_df) == [("identity_a", first_date, 3, 0, 2)]
    assert StoredTable(spark, f"{out}/quarantine/identity_a").read().count() == 0


def test_intake_reads_each_source_row_once(spark, odd_dir, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Warehouse.read
    count_row_udf = udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        Warehouse, "read", lambda *args: original_read(*args).filter(count_row_udf())
    )
    counts = records(source_intake(spark, odd_dir))
    assert rows_read.value == sum(
        row["n_loaded"] + row["n_quarantined"] for row in counts
    )


def test_late_arriving_day_splits_or_merges_holder_intervals(spark, tmp_path, out):
    def load_history(holder_by_day, **date_range):
        rows = [
            (date(2026, 3, day), number(1), person(n))
            for day, n in holder_by_day.items()
        ]
        data_dir = write_warehouse(
            tmp_path / str(len(read_audit_entries(out, "loaded"))), {"identity_a": rows}
        )
        intervals = collect_sorted_tuples(
            line_holder_history(spark, data_dir, output_dir=out, **date_range)
        )
        return [
            (nik, first_seen.day, last_seen.day, end and end.day, n)
            for *_, nik, first_seen, last_seen, end, n in intervals
        ]

    assert load_history({1: 2, 9: 2}) == [(person(2), 1, 9, None, 2)]
    split_intervals = [
        (person(2), 1, 1, 5, 1),
        (person(3), 5, 5, 9, 1),
        (person(2), 9, 9, None, 1),
    ]
    assert (
        load_history({5: 3}, since=date(2026, 3, 5))
        == load_history({5: 3, 9: 2})
        == split_intervals
    )
    assert load_history({5: 2, 20: 4}, until=date(2026, 3, 5)) == [
        (person(2), 1, 9, None, 3)
    ]


def test_ses_merge_resumes_at_first_missing_month(spark, odd_dir, out):
    with crash_before_publishing("latest_ses/versions/00000003.json"):
        latest_ses_merge(spark, odd_dir, output_dir=out)
    for _ in range(2):
        merged_rows = records(latest_ses_merge(spark, odd_dir, output_dir=out))
        assert_same_rows(merged_rows, run_reference_query(odd_dir, "latest_ses_merge"))
    months_per_run = [entry["months"] for entry in read_audit_entries(out, "merged")]
    assert months_per_run == [["2026-03-01", "2026-04-01"], []]


def test_ses_merge_handles_late_arriving_month(spark, tmp_path, out):
    months = [date(2026, month, 1) for month in (1, 2, 3)]
    rows = [("6281400000001", ses, month) for ses, month in zip("ABA", months)]
    data_dir = write_warehouse(tmp_path / "data", {"subscriber_ses": rows[::2]})
    latest_ses_merge(spark, data_dir, output_dir=out)
    add_file(data_dir, "subscriber_ses", rows[1:2])
    merged_df = latest_ses_merge(spark, data_dir, output_dir=out)
    assert collect_sorted_tuples(merged_df) == [
        ("6281400000001", "A", "B", months[0], months[2], 2)
    ]

    older_rows = [("6281400000001", "C", date(2025, 12, 1))]
    purged_dir = write_warehouse(tmp_path / "purged", {"subscriber_ses": older_rows})
    with pytest.raises(SourceError):
        latest_ses_merge(spark, purged_dir, output_dir=out)


def test_reingesting_files_appends_only_new_lines(spark, tmp_path, out):
    lines = generate_edge_case_tables()["provider_lines"]
    data_dir = write_warehouse(tmp_path / "data", {"provider_lines": lines[:150]})
    with crash_before_publishing("quarantine/versions/00000001.json"):
        provider_return_ingest(spark, data_dir, output_dir=out)
    provider_return_ingest(spark, data_dir, output_dir=out)
    add_file(data_dir, "provider_lines", lines[150:])
    stored_rows = records(provider_return_ingest(spark, data_dir, output_dir=out))
    assert_same_rows(
        stored_rows, run_reference_query(data_dir, "provider_return_ingest")
    )
    quarantined_rows = records(StoredTable(spark, f"{out}/quarantine").read())
    assert quarantined_rows and all(
        row["raw_line"] == lines[row["line_id"]][3] for row in quarantined_rows
    )


def test_line_ids_are_stable_across_file_splits(spark, tmp_path):
    files = {
        "long.txt": [f"line {n}\r" if n % 7 else "" for n in range(300)],
        "short.txt": ["é"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        rows = records(read_lines(spark, str(tmp_path)))
    for name, lines in files.items():
        file_lines = [
            (r["line_id"], r["raw_line"]) for r in rows if r["file_name"].endswith(name)
        ]
        assert sorted(file_lines) == list(enumerate(lines, start=min(file_lines)[0]))
    assert len({row["line_id"] for row in rows}) == len(rows)
    assert_same_rows(records(read_lines(spark, str(tmp_path))), rows)


def test_inbox_text_files_are_ingested_as_labels(spark, empty_dir, tmp_path, out):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    provider_lines = [
        f"{'a' * 64}|{NIK}|2025|{income}|" for income in ("900", "N/A", "700")
    ]
    (inbox / "late.txt").write_bytes(
        "\r\n".join(["hash_msisdn|nik", *provider_lines]).encode()
    )
    for _ in range(2):
        lines_df = provider_return_ingest(
            spark, empty_dir, inbox=str(inbox), output_dir=out
        )
    statuses = collect_sorted_tuples(lines_df.select("line_id", "status"))
    assert statuses == list(enumerate(["ok", "bad_income", "ok"], start=statuses[0][0]))
    labels_df = label_table_upsert(spark, empty_dir, inbox=str(inbox))
    assert collect_sorted_tuples(labels_df.select("annual_income", "outcome")) == [
        (700, "inserted")
    ]


def test_similar_inbox_files_are_all_ingested(spark, empty_dir, tmp_path, out):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def ingest_files(day, income_by_file):
        for n, income in income_by_file.items():
            (inbox / f"{n}.txt").write_text(
                f"{'a' * 64}|{person(n % 10)}|2025|{income}|"
            )
            os.utime(inbox / f"{n}.txt", (utc_datetime(3, day).timestamp(),) * 2)
        rows = collect_sorted_tuples(
            provider_return_ingest(spark, empty_dir, inbox=str(inbox), output_dir=out)
        )
        assert len({row[0] for row in rows}) == len(rows)
        labels_df = label_table_upsert(
            spark, empty_dir, inbox=str(inbox), output_dir=out
        )
        return len(rows), [
            income
            for (income,) in collect_sorted_tuples(labels_df.select("annual_income"))
        ]

    assert ingest_files(10, {1: 100, 2: 200}) == (2, [100, 200])
    assert ingest_files(11, {11: "", 3: 300}) == (4, [200, 300])
    # Resend a file with the same name and size but different content.
    assert ingest_files(12, {3: 333}) == ingest_files(12, {}) == (5, [200, 333])
    line_ids = collect_sorted_tuples(
        pseudonym_relink(spark, empty_dir, inbox=str(inbox)).select("line_id")
    )
    assert len(set(line_ids)) == 4


def test_label_upsert_resumes_without_reprocessing_deliveries(spark, odd_dir, out):
    with crash_before_publishing("labels/versions/00000003.json"):
        label_table_upsert(spark, odd_dir, output_dir=out)
    for _ in range(2):
        labels = records(label_table_upsert(spark, odd_dir, output_dir=out))
        assert_same_rows(labels, run_reference_query(odd_dir, "label_table_upsert"))
    merged_deliveries = [
        entry["delivery"] for entry in read_audit_entries(out, "merged")
    ]
    assert merged_deliveries == ["2026-02-01", "2026-03-01", "2026-04-01"]


def test_late_arriving_older_line_does_not_restore_deleted_label(spark, tmp_path, out):
    def make_provider_line(line_id, day, income):
        received_at = datetime(2026, 3, day, tzinfo=timezone.utc)
        return (
            line_id,
            f"{line_id}.txt",
            received_at,
            f"{'a' * 64}|{NIK}|2025|{income}|",
        )

    def upsert_and_get_incomes():
        return collect_sorted_tuples(
            label_table_upsert(spark, data_dir, output_dir=out).select("annual_income")
        )

    data_dir = write_warehouse(
        tmp_path / "data", {"provider_lines": [make_provider_line(1, 20, "")]}
    )
    assert upsert_and_get_incomes() == []
    add_file(data_dir, "provider_lines", [make_provider_line(2, 10, 500)])
    assert upsert_and_get_incomes() == []
    add_file(data_dir, "provider_lines", [make_provider_line(3, 20, 700)])
    assert upsert_and_get_incomes() == [(700,)]
