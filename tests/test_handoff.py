"""Tests for external data handoffs. All salts, phone numbers and national IDs are synthetic."""

import csv
import json
from collections import Counter
from datetime import date
from hashlib import sha256
from math import ceil
from pathlib import Path

import pytest

from samplekit.errors import ConflictError, DeliveryError, QualityGateError
from samplekit.operators.pseudonyms import salted_hash
from samplekit.plans import handoff, submission
from samplekit.plans.follow_ups import replacement_wave_sample
from samplekit.plans.privacy import handoff_checklist
from samplekit.plans.provider_files import pseudonym_relink
from samplekit.plans.representativeness import allocation_check, distribution_profile
from samplekit.plans.sample_quality import sample_qc_report
from samplekit.plans.samples import (
    quota_sample,
    simple_random_sample,
    stratified_sample,
)
from samplekit.plans.submission import validation_sampling_run
from samplekit.sources.outbox import MANIFEST
from samplekit.sources.tables import StoredTable
from tests.brute_force import apportion
from tests.support import (
    crash_before_publishing,
    run_reference_query,
    read_delivered_csv,
    frame,
    read_audit_entries,
    query,
    records,
    collect_sorted_tuples,
    write_warehouse,
)

SALT = "made-up-secret"


def expected_hash(msisdn, salt=SALT):
    return sha256(f"{msisdn}||{salt}".encode()).hexdigest()


def make_submission_row(
    msisdn_suffix, wave, nik="0123450101900001", district='Port, "Old"'
):
    attributes = (district, "North", "Gamer", "25-34", "Low", "Low", "C")
    return (
        f"62814{msisdn_suffix:08d}",
        nik,
        "brand_a",
        *attributes,
        wave,
        date(2026, 1, wave),
    )


def test_pseudonyms_are_salted_sha256(spark):
    msisdn_df = frame(spark, "msisdn bigint", [(628141,), (None,)])
    digest = "bf8c766ccc0bc14bc5ba671d338249d7461c871c8107e24df0d43d0dab7c986e"
    assert collect_sorted_tuples(
        msisdn_df.select(salted_hash(spark, "msisdn", "S"))
    ) == [(digest,), (None,)]
    with pytest.raises(ValueError):
        salted_hash(spark, "msisdn", "")


def test_salt_does_not_leak_into_query_plans_logs_or_files(
    spark, odd_dir, out, capsys, caplog
):
    caplog.set_level("INFO", "samplekit")
    hashes_df = spark.range(3).select(salted_hash(spark, "id", SALT))
    hashes_df.collect()
    for mode in ("extended", "formatted", "codegen"):
        hashes_df.explain(mode)
    pseudonym_relink(spark, odd_dir, salt=SALT).explain("extended")
    handoff.provider_file_delivery(spark, odd_dir, salt=SALT, output_dir=out)
    assert SALT not in capsys.readouterr().out + caplog.text
    files = [path for path in Path(out).rglob("*") if path.is_file()]
    assert not any(SALT.encode() in path.read_bytes() for path in files)


def test_new_sample_can_be_profiled_and_handed_off(spark, odd_dir, out):
    sample = records(stratified_sample(spark, odd_dir, output_dir=out))
    profile = distribution_profile(
        spark, odd_dir, sample_path=f"{out}/sample"
    ).collect()
    assert sum(row.n for row in profile) == 7 * len(sample)
    assert profile == sorted(profile, key=lambda row: (row.dimension, -row.n))
    for _ in range(2):
        handoff_df = handoff.external_handoff(
            spark, odd_dir, sample_path=f"{out}/sample", salt=SALT, output_dir=out
        )
    assert collect_sorted_tuples(handoff_df.select("hash_msisdn", "nik")) == sorted(
        (expected_hash(row["msisdn"]), row["nik"]) for row in sample
    )


@pytest.mark.parametrize(
    ("draw", "table"),
    [
        (stratified_sample, "sample"),
        (simple_random_sample, "sample"),
        (quota_sample, "sample"),
        (replacement_wave_sample, "waves"),
    ],
)
def test_new_sample_passes_qc_and_is_delivered_as_next_wave(
    spark, small_dir, out, draw, table
):
    sample = records(draw(spark, small_dir, output_dir=out))
    path = f"{out}/{table}"
    sample_qc_report(spark, small_dir, sample_path=path, stop_on_failure=True)
    delivered_df = handoff.provider_file_delivery(
        spark, small_dir, sample_path=path, new_wave=5, salt=SALT
    )
    expected = sorted((5, expected_hash(row["msisdn"])) for row in sample)
    assert collect_sorted_tuples(delivered_df.select("wave", "hash_msisdn")) == expected


def test_new_stratified_sample_meets_allocation(spark, odd_dir, out):
    stratified_sample(spark, odd_dir, output_dir=out)
    strata_df = allocation_check(spark, odd_dir, sample_path=f"{out}/sample")
    assert set(collect_sorted_tuples(strata_df.select("verdict"))) == {("met",)}


def test_sample_from_eligible_universe_passes_checklist(spark, odd_dir, out):
    delivered_rows = records(validation_sampling_run(spark, odd_dir, output_dir=out))
    checklist = records(
        handoff_checklist(spark, odd_dir, sample_path=f"{out}/raw_sample")
    )
    previous_niks = set(query(odd_dir, "FROM stored_sample")["nik"].to_pylist())
    flagged_counts = {
        row["item"]: row["n_affected"] for row in checklist if row["n_affected"]
    }
    assert flagged_counts == {
        "sent_before": sum(row["nik"] in previous_niks for row in delivered_rows)
    }
    assert {(row["n_lines"], row["wave_cleared"]) for row in checklist} == {
        (len(delivered_rows), True)
    }


def test_checklist_rejects_sample_that_ignores_consent(spark, odd_dir, out):
    checklist_options = {"sample_path": f"{out}/sample", "stop_on_failure": True}
    stratified_sample(spark, odd_dir, output_dir=out)
    with pytest.raises(QualityGateError, match="must not be shared"):
        handoff_checklist(spark, odd_dir, **checklist_options)
    sample = records(
        stratified_sample(spark, odd_dir, only_eligible=True, output_dir=out)
    )
    eligible_msisdns = {line["msisdn"] for line in eligible_lines(odd_dir)}
    assert sample and {row["msisdn"] for row in sample} <= eligible_msisdns
    handoff_checklist(spark, odd_dir, **checklist_options)


def test_handoff_allows_only_subsets_of_approved_fields(spark, tmp_path):
    data_dir = write_warehouse(tmp_path, {"stored_sample": [make_submission_row(1, 1)]})
    expected = [(expected_hash("6281400000001"), "0123450101900001")]
    assert (
        collect_sorted_tuples(
            handoff.external_handoff(spark, data_dir, salt=SALT, fields=["nik"])
        )
        == expected
    )
    assert (
        collect_sorted_tuples(handoff.minimal_handoff(spark, data_dir, salt=SALT))
        == expected
    )
    with pytest.raises(ValueError, match="msisdn"):
        handoff.external_handoff(spark, data_dir, fields=["nik", "msisdn"])


def test_redelivery_overwrites_only_incoming_waves(spark, tmp_path, out):
    first_dir = write_warehouse(
        tmp_path / "a",
        {
            "stored_sample": [
                make_submission_row(1, 1),
                make_submission_row(2, 2),
                make_submission_row(3, 3),
            ]
        },
    )
    handoff.provider_file_delivery(spark, first_dir, salt=SALT, output_dir=out)
    rows = [
        make_submission_row(4, 2),
        make_submission_row(4, 2),
        make_submission_row(5, 2),
        make_submission_row(5, 2, district=None),
        make_submission_row(6, 3, nik="12"),
    ]
    second_dir = write_warehouse(tmp_path / "b", {"stored_sample": rows})
    delivered_df = handoff.provider_file_delivery(
        spark, second_dir, salt=SALT, output_dir=out
    )

    expected = [
        (1, expected_hash("6281400000001")),
        (2, expected_hash("6281400000004")),
    ]
    assert collect_sorted_tuples(delivered_df.select("wave", "hash_msisdn")) == expected
    assert [row["hash_msisdn"] for row in read_delivered_csv(out)] == [
        row[1] for row in expected
    ]
    held_back_df = (
        StoredTable(spark, f"{out}/held_back").read().select("wave", "reason")
    )
    assert collect_sorted_tuples(held_back_df) == [(2, "conflicting_rows")] * 2 + [
        (3, "invalid_nik")
    ]
    audit_entry = read_audit_entries(out, "delivered")[-1]
    assert {wave["wave"]: wave["n_delivered"] for wave in audit_entry["waves"]} == {
        2: 1,
        3: 0,
    }

    (csv_path,) = Path(audit_entry["folders"][0]).glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        header, row = csv.reader(csv_file)
    assert tuple(header) == handoff.DELIVERED_COLUMNS
    assert row[1:3] == ["0123450101900001", 'Port, "Old"']


@pytest.mark.parametrize("options", [{}, {"salt": SALT, "unsalted": True}])
def test_minimal_handoff_requires_exactly_one_of_salt_or_unsalted(
    spark, odd_dir, out, options
):
    with pytest.raises(ValueError, match="either a salt"):
        handoff.minimal_handoff(spark, odd_dir, output_dir=out, **options)
    assert not Path(out).exists()


def test_conflicts_and_failed_validation_leave_delivery_unchanged(
    spark, tmp_path, out, monkeypatch
):
    first_dir = write_warehouse(
        tmp_path / "a", {"stored_sample": [make_submission_row(1, 1)]}
    )
    second_dir = write_warehouse(
        tmp_path / "b", {"stored_sample": [make_submission_row(2, 2)]}
    )
    handoff.provider_file_delivery(spark, first_dir, salt=SALT, output_dir=out)
    original_rows = read_delivered_csv(out)
    with pytest.raises(ConflictError, match="another layout"):
        handoff.provider_file_delivery(spark, second_dir, delimiter=";", output_dir=out)
    Path(out, "delivery/wave=2").mkdir()
    with pytest.raises(ConflictError, match="not delivered by this job"):
        handoff.provider_file_delivery(spark, second_dir, output_dir=out)
    make_validator = handoff.reads_back_as
    monkeypatch.setattr(
        handoff, "reads_back_as", lambda df: make_validator(df.limit(0))
    )
    with pytest.raises(DeliveryError):
        handoff.provider_file_delivery(spark, first_dir, salt="another", output_dir=out)
    assert read_delivered_csv(out) == original_rows


def test_delivery_uses_approved_fields_and_provider_layout(spark, tmp_path, out):
    data_dir = write_warehouse(
        tmp_path / "data", {"stored_sample": [make_submission_row(1, 1)]}
    )
    layout = {
        "fields": ["age_bin", "nik"],
        "headers": ["Ref. no", "AGE", "ID"],
        "delimiter": "|",
    }
    delivered_df = handoff.provider_file_delivery(
        spark, data_dir, salt=SALT, output_dir=out, **layout
    )
    values = (expected_hash("6281400000001"), "25-34", "0123450101900001")
    assert collect_sorted_tuples(delivered_df) == [(1, *values)]
    assert read_delivered_csv(out, "|") == [dict(zip(layout["headers"], values))]
    with pytest.raises(ValueError, match="cannot match"):
        handoff.provider_file_delivery(spark, data_dir, fields=["age_bin"])


def test_read_back_validation_detects_row_and_schema_mismatches(spark):
    schema = ", ".join(f"{name} string" for name in handoff.DELIVERED_COLUMNS)
    row = ("a" * 64, "0123450101900001", None, *"abcdef")
    validate = handoff.reads_back_as(frame(spark, schema, [row]))
    validate(frame(spark, schema, [row]))
    for corrupted_rows in (
        [],
        [row, row],
        [(*row[:2], "", *row[3:])],
        [(row[0], "1.2E+14", *row[2:])],
    ):
        with pytest.raises(DeliveryError):
            validate(frame(spark, schema, corrupted_rows))
    with pytest.raises(DeliveryError):
        validate(frame(spark, f"{schema}, msisdn string", [(*row, "6281400000001")]))


def test_wave_failing_qc_is_reported_and_can_be_excluded(spark, tmp_path, out):
    rows = [
        make_submission_row(1, 1, district=None),
        make_submission_row(2, 2),
        make_submission_row(2, 2),
    ]
    data_dir = write_warehouse(tmp_path / "data", {"stored_sample": rows})
    with pytest.raises(QualityGateError, match=r"\[2\]"):
        sample_qc_report(spark, data_dir, stop_on_failure=True, output_dir=out)
    assert len(read_audit_entries(out, "quality")[0]["results"]) == 24
    delivered_df = handoff.provider_file_delivery(
        spark, data_dir, only_passing_waves=True
    )
    assert collect_sorted_tuples(delivered_df.select("wave")) == [(1,)]


def eligible_lines(data_dir):
    verdict_by_msisdn = {
        row["msisdn"]: row["verdict"]
        for row in run_reference_query(data_dir, "eligible_universe")
    }
    lines = run_reference_query(data_dir, "sampling_frame")
    return [
        line for line in lines if verdict_by_msisdn.get(line["msisdn"]) == "eligible"
    ]


def test_submission_samples_two_fifths_of_small_universe(spark, any_dir, out):
    universe = {expected_hash(line["msisdn"]): line for line in eligible_lines(any_dir)}
    expected = Counter()
    for brand in ("brand_a", "brand_b"):
        stratum_sizes = Counter(
            line["stratum_key"] for line in universe.values() if line["brand"] == brand
        )
        expected.update(apportion(stratum_sizes, ceil(2 * stratum_sizes.total() / 5)))

    delivered_rows = records(
        validation_sampling_run(spark, any_dir, salt=SALT, output_dir=out)
    )
    sampled_lines = [universe[row.pop("hash_msisdn")] for row in delivered_rows]
    assert len({line["msisdn"] for line in sampled_lines}) == len(sampled_lines)
    assert Counter(line["stratum_key"] for line in sampled_lines) == expected
    assert all(
        row.items() <= line.items() for row, line in zip(delivered_rows, sampled_lines)
    )
    assert read_audit_entries(out, "universe")[0]["size"] == len(universe)
    assert "nik" in read_audit_entries(out, "personal_fields")[0]
    assert json.loads(Path(out, "submission.json").read_text())["n_rows"] == len(
        sampled_lines
    )


def test_submission_scope_and_size_are_configurable(spark, odd_dir):
    delivered_df = validation_sampling_run(
        spark, odd_dir, target=2, factor=2.5, provinces=["North"]
    )
    assert collect_sorted_tuples(delivered_df.select("province")) == [("North",)] * 10


def test_submission_strata_and_fields_are_configurable(spark, odd_dir, out):
    lines = eligible_lines(odd_dir)
    expected = Counter()
    for brand in ("brand_a", "brand_b"):
        stratum_sizes = Counter(
            line["age_bin"] for line in lines if line["brand"] == brand
        )
        expected.update(apportion(stratum_sizes, 10))
    design = {"target": 5, "strata": ["age_bin"], "fields": ["nik", "age_bin"]}
    delivered_df = validation_sampling_run(spark, odd_dir, output_dir=out, **design)
    assert delivered_df.columns == ["hash_msisdn", "nik", "age_bin"]
    assert Counter(row["age_bin"] for row in read_delivered_csv(out)) == expected


def test_scope_is_union_of_provinces_and_districts(spark, odd_dir, out):
    scope = {"provinces": ["north"], "districts": ["Port"]}
    validation_sampling_run(spark, odd_dir, output_dir=out, **scope)
    lines = eligible_lines(odd_dir)
    n_in_scope = sum(
        line["province"] == "north" or line["kabupaten"] == "Port" for line in lines
    )
    assert 0 < read_audit_entries(out, "universe")[0]["size"] == n_in_scope < len(lines)


def test_empty_universe_returns_empty_submission(spark, empty_dir):
    assert records(validation_sampling_run(spark, empty_dir)) == []


def test_restart_does_not_resample_or_resubmit(spark, odd_dir, empty_dir, out):
    expected = collect_sorted_tuples(validation_sampling_run(spark, odd_dir))
    with crash_before_publishing(MANIFEST):
        validation_sampling_run(spark, odd_dir, output_dir=out)
    # Restart with empty sources so that any resampling would change the result.
    with crash_before_publishing("submission.json"):
        validation_sampling_run(spark, empty_dir, output_dir=out)
    assert (
        collect_sorted_tuples(validation_sampling_run(spark, empty_dir, output_dir=out))
        == expected
    )
    submission_json = Path(out, "submission.json").read_text()
    assert (
        collect_sorted_tuples(validation_sampling_run(spark, empty_dir, output_dir=out))
        == expected
    )
    assert Path(out, "submission.json").read_text() == submission_json
    with pytest.raises(ConflictError):
        validation_sampling_run(spark, odd_dir, seed="another", output_dir=out)
    with pytest.raises(DeliveryError, match="salt"):
        validation_sampling_run(spark, odd_dir, salt=SALT, output_dir=out)


def test_failed_quality_gate_blocks_delivery(spark, odd_dir, out, monkeypatch):
    original_draw = submission.draw_per_stratum

    def draw_duplicates_with_null_nik(*args, **kwargs):
        sample_df = original_draw(*args, **kwargs).selectExpr(
            "* EXCEPT (nik)", "string(NULL) AS nik"
        )
        return sample_df.union(sample_df)

    monkeypatch.setattr(submission, "draw_per_stratum", draw_duplicates_with_null_nik)
    with pytest.raises(
        QualityGateError, match="strata_off_quota, repeated_msisdn, missing_nik"
    ):
        validation_sampling_run(spark, odd_dir, output_dir=out)
    assert read_audit_entries(out, "quality")
    assert (
        not Path(out, "delivery").exists() and not Path(out, "submission.json").exists()
    )
