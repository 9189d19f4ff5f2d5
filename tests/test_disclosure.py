"""Tests for data-sharing agreements, exports and erasure. Salts and personal data are synthetic."""

import json
from dataclasses import asdict, replace
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from samplekit.errors import AgreementError
from samplekit.models.applicability import model_applicability_report
from samplekit.models.partners import partner_score_export
from samplekit.models.scoring import income_train_and_score
from samplekit.plans.agreements import (
    PILOT_AGREEMENT,
    Agreement,
    SharedField,
    disclosure_register,
)
from samplekit.plans.erasure import restricted_data_erasure
from samplekit.sources.outbox import MANIFEST
from samplekit.sources.tables import StoredTable
from tests.made_up import (
    make_account,
    answer,
    utc_datetime,
    number,
    person,
    sampled,
    make_subscriber_tables,
)
from tests.support import (
    add_file,
    assert_same_rows,
    crash_before_publishing,
    run_reference_query,
    read_delivered_csv,
    read_audit_entries,
    query,
    records,
    collect_sorted_tuples,
    write_warehouse,
)

SALT = "made-up-secret"
KEY = SharedField("nik", "ID", "national id", "consent")


def expected_hash(identifier):
    return sha256(f"{identifier}||{SALT}".encode()).hexdigest()


def test_delivery_metadata_and_register_match_agreement(spark, tmp_path, out):
    rows = [
        sampled(1, 1, district="A;b"),
        sampled(1, 3, district=None),
        sampled(2, 1, nik="bad"),
    ]
    data_dir = write_warehouse(tmp_path / "data", {"stored_sample": rows})
    for _ in range(2):
        register_df = disclosure_register(spark, data_dir, salt=SALT, output_dir=out)
    assert [row[1:] for row in collect_sorted_tuples(register_df)] == [
        ("age_bin", "35-44", "AGE_GROUP", "legitimate_interest", 1, 3, 2),
        ("hash_msisdn", expected_hash(number(1)), "LINE_REF", "consent", 1, 3, 2),
        ("kabupaten", "A;b", "DISTRICT", "legitimate_interest", 1, 1, 1),
        ("nik", person(1), "NATIONAL_ID", "consent", 1, 3, 2),
    ]
    first_row, _ = read_delivered_csv(out, delimiter=";")
    assert list(first_row) == ["NATIONAL_ID", "LINE_REF", "DISTRICT", "AGE_GROUP"]
    assert list(first_row.values()) == [
        person(1),
        expected_hash(number(1)),
        "A;b",
        "35-44",
    ]
    agreement_path = max(Path(out).glob("papers/[0-9]*.json"))
    assert Agreement.load(agreement_path) == PILOT_AGREEMENT
    assert json.loads(agreement_path.read_text())["fields"][0] == asdict(
        PILOT_AGREEMENT.fields[0]
    )


@pytest.mark.parametrize(
    ("agreement", "complaint"),
    [
        (Agreement((KEY,)), "matching key"),
        (Agreement((replace(KEY, definition=" "),), "nik"), "nik has no definition"),
        (Agreement((replace(KEY, legal_basis=""),), "nik"), "nik has no legal basis"),
        (
            Agreement((KEY, replace(KEY, name="msisdn")), "nik"),
            "msisdn may not be shared",
        ),
    ],
)
def test_rejects_invalid_agreement(spark, odd_dir, out, agreement, complaint):
    with pytest.raises(AgreementError, match=complaint):
        disclosure_register(spark, odd_dir, agreement=agreement, output_dir=out)
    assert not Path(out).exists()


def test_partner_export_has_one_score_per_shareable_person(spark, small_dir, out):
    scored_df = income_train_and_score(spark, small_dir, output_dir=out)
    scores = dict(collect_sorted_tuples(scored_df.select("msisdn", "predicted_income")))
    trusted_flags = dict(
        collect_sorted_tuples(
            model_applicability_report(spark, small_dir).select("msisdn", "trusted")
        )
    )
    eligibility = {
        row["msisdn"]: row["verdict"]
        for row in run_reference_query(small_dir, "eligible_universe")
    }
    restricted = query(
        small_dir, "FROM subscriber_accounts WHERE sharing_restricted IS NOT FALSE"
    )
    restricted = set(restricted["msisdn"].to_pylist())
    msisdns_by_nik = {}
    expected = []
    for row in run_reference_query(small_dir, "valid_identities"):
        msisdns_by_nik.setdefault(row["nik"], set()).add(row["msisdn"])
    for nik, msisdns in msisdns_by_nik.items():
        eligible = [
            msisdn for msisdn in msisdns if eligibility.get(msisdn) == "eligible"
        ]
        if eligible and len(msisdns) <= 10 and not msisdns & restricted:
            max_score = max(map(scores.get, eligible))
            trusted = all(map(trusted_flags.get, eligible))
            expected.append(
                dict(
                    hash_nik=expected_hash(nik),
                    n_lines=len(eligible),
                    income_score=max_score,
                    trusted=trusted,
                )
            )

    options = {"scores_path": f"{out}/scores", "output_dir": out}
    exported_df = partner_score_export(spark, small_dir, salt=SALT, **options)
    assert_same_rows(records(exported_df), expected)
    (entry,) = read_audit_entries(out, "exported")
    assert entry["model_version"] == 1 and sum(entry["people"].values()) == len(
        msisdns_by_nik
    )
    with crash_before_publishing(MANIFEST):
        partner_score_export(spark, small_dir, salt="another", **options)
    assert_same_rows(pq.read_table(f"{out}/delivery").to_pylist(), expected)


@pytest.mark.parametrize("n_lines", [0, 1])
def test_partner_export_has_null_scores_without_labels(spark, tmp_path, n_lines):
    data_dir = write_warehouse(tmp_path, make_subscriber_tables(range(n_lines)))
    exported_df = partner_score_export(spark, data_dir, salt=SALT)
    assert (
        collect_sorted_tuples(exported_df)
        == [(expected_hash(person(0)), 1, None, False)] * n_lines
    )


def test_erasure_recovers_from_crash_and_applies_new_restrictions(spark, tmp_path, out):
    raw_lines = [
        f" {expected_hash(number(1)).upper()} |cut",
        f"x|{person(1)}",
        f"hash_msisdn|{person(1)}",
        "",
    ]
    tables = {
        "subscriber_accounts": [make_account(n, restricted=True) for n in (1, 2)],
        "stored_sample": [
            sampled(1, 1),
            sampled(2, 1, nik=person(3)),
            *[sampled(3, 2)] * 2,
        ],
        "provider_returns": [answer(1, 1, 100), answer(3, 3, 300)],
        "provider_lines": [
            (n, "a.txt", utc_datetime(3, 1), text) for n, text in enumerate(raw_lines)
        ],
    }
    data_dir = write_warehouse(tmp_path / "data", tables)

    def run_erasure():
        return collect_sorted_tuples(
            restricted_data_erasure(spark, data_dir, salt=SALT, output_dir=out)
        )

    def read_deletion_list():
        return collect_sorted_tuples(StoredTable(spark, f"{out}/deletion_list").read())

    retained_lines = [("provider_lines", "2", 1), ("provider_lines", "3", 1)]
    for _ in range(2):
        assert run_erasure() == [
            *retained_lines,
            ("provider_returns", "3", 1),
            ("stored_sample", number(3), 2),
        ]
    assert read_deletion_list() == sorted((1, expected_hash(number(n))) for n in (1, 2))
    assert [entry["n_rows"] for entry in read_audit_entries(out, "erased")] == [
        1,
        2,
        2,
        0,
        0,
        0,
    ]
    all_versions = pq.read_table(f"{out}/kept/stored_sample/data")
    assert set(all_versions["msisdn"].to_pylist()) == {
        number(3)
    } and not read_audit_entries(out, "to_purge")

    add_file(data_dir, "subscriber_accounts", [make_account(3, restricted=True)])
    with crash_before_publishing("stored_sample/versions/00000002.json"):
        run_erasure()
    assert run_erasure() == retained_lines
    assert read_deletion_list()[2:] == [(2, expected_hash(number(3)))]
    tables_to_purge = {entry["table"] for entry in read_audit_entries(out, "to_purge")}
    assert tables_to_purge == {"stored_sample", "provider_returns"}
