"""Tests for the command-line interface. The salt is a dummy value."""

from datetime import date
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from samplekit.cli import EXIT_JOB_ERROR, build_parser, main
from samplekit.functions.dates import Period
from samplekit.sources.tables import StoredTable
from tests.support import (
    arrow_table,
    assert_same_rows,
    run_reference_query,
    query,
    collect_sorted_tuples,
)


def parse(*arguments):
    return build_parser().parse_args([*arguments, "--data-dir", "data"])


def test_options_are_parsed_as_job_parameter_types():
    args = parse("stratified_sample", "--since", "2026-04-01", "--hard-cap", "9")
    assert (args.since, args.hard_cap, args.target) == (date(2026, 4, 1), 9, 25_000)
    assert parse("oversampling_plan", "--match-pcts", "35", "55").match_pcts == [35, 55]
    feature_args = parse("subscriber_features", "--period", "2025-07+6")
    assert feature_args.period == Period(date(2025, 7, 1), 6)


@pytest.mark.parametrize("arguments", [[], ["--salt", "made-up"]])
def test_rejects_missing_or_inline_salt(arguments):
    with pytest.raises(SystemExit):
        parse("external_handoff", *arguments)


def test_unsalted_hashes_require_explicit_flag(spark, odd_dir, out):
    with pytest.raises(SystemExit):
        parse("minimal_handoff")
    assert (
        main(["minimal_handoff", "--data-dir", odd_dir, "--unsalted", "--result", out])
        == 0
    )
    assert_same_rows(
        pq.read_table(out).to_pylist(), run_reference_query(odd_dir, "unsalted_handoff")
    )


def test_handoff_reads_salt_from_file(spark, odd_dir, tmp_path, out):
    salt_file = tmp_path / "salt"
    salt_file.write_text("made-up\n")
    options = [
        "--data-dir",
        odd_dir,
        "--output-dir",
        out,
        "--salt-file",
        str(salt_file),
    ]
    assert main(["external_handoff", *options]) == 0
    msisdns = query(odd_dir, "FROM stored_sample")["msisdn"].to_pylist()
    expected = sorted(
        (sha256(f"{msisdn}||made-up".encode()).hexdigest(),) for msisdn in msisdns
    )
    stored_df = StoredTable(spark, f"{out}/sample_external").read()
    assert collect_sorted_tuples(stored_df.select("hash_msisdn")) == expected


def test_report_can_be_written_and_shown(spark, odd_dir, out, capsys):
    assert (
        main(
            ["exclusion_report", "--data-dir", odd_dir, "--result", out, "--show", "7"]
        )
        == 0
    )
    assert pq.read_table(out).num_rows == 7
    assert "no_valid_nik" in capsys.readouterr().out


def test_failed_quality_check_exits_with_job_error(spark, odd_dir):
    assert (
        main(["sample_qc_report", "--data-dir", odd_dir, "--stop-on-failure"])
        == EXIT_JOB_ERROR
    )


def test_job_fails_fast_on_missing_source_column(spark, tmp_path, caplog):
    pq.write_table(
        arrow_table({"nik": "string"}, []), tmp_path / "provider_returns.parquet"
    )
    assert (
        main(["income_labels", "--data-dir", str(tmp_path), "--show", "1"])
        == EXIT_JOB_ERROR
    )
    assert "provider_returns.tax_year is missing" in caplog.text
