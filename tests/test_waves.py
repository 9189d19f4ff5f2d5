"""Wave lifecycle tests, from sampling to labels. The salt, identities and incomes are synthetic."""

import os
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from samplekit.errors import ConflictError, QualityGateError
from samplekit.plans import waves
from samplekit.plans.features import training_table
from samplekit.plans.follow_ups import replacement_wave_sample
from samplekit.plans.matching import match_rate_by_segment, return_reconciliation
from samplekit.plans.provider_files import label_table_upsert, pseudonym_relink
from samplekit.sources.tables import StoredTable
from samplekit.sources.warehouse import HISTORY_PATH_SETTING, LABELS_PATH_SETTING
from samplekit.streaming.answers import stream_match_tracker
from tests.made_up import (
    make_account,
    answer,
    make_call_event,
    utc_datetime,
    number,
    person,
    sampled,
    make_subscriber_tables,
)
from tests.support import (
    add_file,
    crash_before_publishing,
    read_delivered_csv,
    read_audit_entries,
    records,
    settings,
    collect_sorted_tuples,
    write_warehouse,
)

SALT = "made-up-secret"
MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)


@pytest.fixture(scope="module")
def town_dir(tmp_path_factory):
    targets = {"quota_targets": [("35-44", "C", 3, 70), ("35-44", "D", 1, 40)]}
    return write_warehouse(
        tmp_path_factory.mktemp("town"), make_subscriber_tables(range(40)) | targets
    )


def test_wave_lifecycle_from_delivery_to_label_upsert(spark, tmp_path, out):
    # Subscriber 1 was already sent, 2 is restricted and 3 has no recent usage. Subscriber 4 just
    # meets the minimum tenure by May.
    tables = make_subscriber_tables(range(1, 8)) | {"stored_sample": [sampled(1, 4)]}
    tables["subscriber_accounts"][1] = make_account(2, restricted=True)
    tables["usage_events"][2] = make_call_event(3, 3, utc_datetime(1, 30))
    tables["subscriber_accounts"][3] = make_account(4, date(2025, 11, 2))
    data_dir = write_warehouse(tmp_path / "data", tables)
    history_path = f"{out}/history"

    wave_options = {"submitted_on": MAY, "target": 4, "fields": ["nik"], "salt": SALT}
    sent_df = waves.send_wave(spark, data_dir, output_dir=out, **wave_options)
    assert collect_sorted_tuples(sent_df.select("wave", "msisdn")) == [
        (5, number(n)) for n in (4, 5, 6, 7)
    ]
    (universe_audit,) = read_audit_entries(f"{out}/waves/{MAY}", "universe")
    assert universe_audit["exclusions"] == {
        "sent_before": 1,
        "restricted": 1,
        "no_usage": 1,
    }
    hashes = {row.pop("nik"): row for row in read_delivered_csv(out)}
    assert [list(row) for row in hashes.values()] == [["hash_msisdn"]] * 4

    add_file(
        data_dir,
        "provider_returns",
        [answer(n, n, 100 * n, utc_datetime(5, 9)) for n in (4, 5, 6)],
    )
    rates_df = match_rate_by_segment(spark, data_dir, history_path=history_path).filter(
        "value = 'all'"
    )
    assert collect_sorted_tuples(rates_df.select("wave", "match_rate")) == [
        (4, 0),
        (5, 0.75),
        (None, 0.6),
    ]
    outcomes_df = return_reconciliation(
        spark, data_dir, history_path=history_path
    ).select("outcome")
    assert Counter(collect_sorted_tuples(outcomes_df)) == {
        ("matched",): 3,
        ("unanswered",): 2,
    }
    tracker_df = stream_match_tracker(spark, data_dir, history_path=history_path)
    assert collect_sorted_tuples(tracker_df.select("wave", "n_labelled")) == [
        (4, 0),
        (5, 3),
    ]
    for only_eligible, expected in ((False, [(6, number(3))]), (True, [])):
        options = {"only_eligible": only_eligible, "as_of": JUNE}
        replacements_df = replacement_wave_sample(
            spark, data_dir, history_path=history_path, **options
        )
        assert (
            collect_sorted_tuples(replacements_df.select("wave", "msisdn")) == expected
        )

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    updates = {person(4): "", person(6): "666"}
    lines = [
        f"{hashes[nik]['hash_msisdn']}|{nik}|2025|{income}|"
        for nik, income in updates.items()
    ]
    (inbox / "changes.txt").write_text("\n".join(lines))
    os.utime(inbox / "changes.txt", (utc_datetime(5, 20).timestamp(),) * 2)
    links_df = pseudonym_relink(
        spark, data_dir, inbox=str(inbox), salt=SALT, history_path=history_path
    )
    assert (
        collect_sorted_tuples(links_df.select("link_status", "wave"))
        == [("linked", 5)] * 2
    )
    label_table_upsert(spark, data_dir, inbox=str(inbox), output_dir=out)
    with settings(
        spark,
        {HISTORY_PATH_SETTING: history_path, LABELS_PATH_SETTING: f"{out}/labels"},
    ):
        training_df = training_table(spark, data_dir).select("msisdn", "annual_income")
    assert collect_sorted_tuples(training_df) == [(number(5), 500), (number(6), 666)]


@pytest.mark.parametrize(
    ("strategy", "column", "expected"),
    [("quota", "ses_category", {"C": 6, "D": 2}), ("random", "brand", {"brand_a": 4})],
)
def test_send_wave_supports_quota_and_random_sampling(
    spark, town_dir, strategy, column, expected
):
    sent = records(
        waves.send_wave(spark, town_dir, submitted_on=MAY, strategy=strategy, target=4)
    )
    assert Counter(row[column] for row in sent) == expected


def test_restart_does_not_resample_or_duplicate_waves(spark, town_dir, empty_dir, out):
    with crash_before_publishing("history/versions/00000003.json"):
        waves.wave_cycle_run(spark, town_dir, target=6, output_dir=out)
    # Restart against empty sources so that any resampling would change the result.
    for _ in range(2):
        history = records(
            waves.wave_cycle_run(spark, empty_dir, target=6, output_dir=out)
        )
        assert Counter(row["wave"] for row in history) == {1: 6, 2: 6}
    niks = {row["nik"] for row in history}
    assert (
        sorted(row["nik"] for row in read_delivered_csv(out)) == sorted(niks)
        and len(niks) == 12
    )
    with pytest.raises(ConflictError):
        waves.wave_cycle_run(spark, town_dir, target=7, output_dir=out)


def test_quality_gate_failure_blocks_delivery_and_history_append(
    spark, town_dir, out, monkeypatch
):
    original_draw = waves.draw_per_stratum
    monkeypatch.setattr(
        waves,
        "draw_per_stratum",
        lambda *args, **kwargs: original_draw(*args, **kwargs).limit(1),
    )
    with pytest.raises(QualityGateError):
        waves.send_wave(spark, town_dir, submitted_on=MAY, output_dir=out)
    assert not Path(out, "delivery").exists()
    assert StoredTable(spark, f"{out}/history").read().count() == 0
