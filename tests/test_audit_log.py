"""Tests that each job's audit log is consistent with its output."""

from collections import Counter

from samplekit.plans.features import training_table
from samplekit.plans.privacy import anonymised_release
from samplekit.plans.samples import auditable_person_draw
from samplekit.plans.universe import eligible_universe, imputed_profile
from samplekit.plans.weighting import raking_weights
from samplekit.sources.tables import StoredTable
from tests.support import read_audit_entries, query, records


def read_msisdns(data_dir, table):
    return set(query(data_dir, f"FROM {table}")["msisdn"].to_pylist())


def test_logs_universe_size_and_exclusions(spark, odd_dir, out):
    rows = records(eligible_universe(spark, odd_dir, output_dir=out))
    verdict_counts = Counter(row["verdict"] for row in rows)
    (entry,) = read_audit_entries(out, "universe")
    assert (entry["size"], entry["exclusions"]) == (
        verdict_counts.pop("eligible"),
        verdict_counts,
    )


def test_logs_imputed_count_per_column(spark, odd_dir, out):
    rows = records(imputed_profile(spark, odd_dir, output_dir=out))
    (entry,) = read_audit_entries(out, "imputed")
    assert entry["age"] == sum(row["age_imputed"] for row in rows) > 0
    assert entry["ses_category"] == sum(row["ses_imputed"] for row in rows) > 0


def test_logs_generalised_and_suppressed_counts(spark, odd_dir, out):
    released = records(anonymised_release(spark, odd_dir, output_dir=out))
    assert min(Counter(tuple(record.values()) for record in released).values()) >= 5
    (entry,) = read_audit_entries(out, "released")
    for level, count in Counter(record["blur"] for record in released).items():
        assert entry[f"blur_{level}"] == count
    assert entry["suppressed"] == len(read_msisdns(odd_dir, "stored_sample")) - len(
        released
    )


def test_logs_training_table_coverage(spark, odd_dir, out):
    rows = records(training_table(spark, odd_dir, output_dir=out))
    sampled = read_msisdns(odd_dir, "stored_sample")
    (entry,) = read_audit_entries(out, "coverage")
    assert (entry["sampled"], entry["complete"]) == (len(sampled), len(rows))
    assert entry["without_features"] == len(
        sampled - read_msisdns(odd_dir, "subscriber_accounts")
    )


def test_logs_raking_iterations_and_convergence(spark, small_dir, out):
    raking_weights(spark, small_dir, output_dir=out)
    (entry,) = read_audit_entries(out, "raked")
    assert entry["totals_met"] and 1 < entry["passes"] < 100


def test_auditable_draw_stores_seed_and_quotas(spark, odd_dir, out):
    sample = records(
        auditable_person_draw(spark, odd_dir, seed="april", output_dir=out)
    )
    table = StoredTable(spark, f"{out}/quotas")
    assert (
        table.notes["seed"]
        == StoredTable(spark, f"{out}/sample").notes["seed"]
        == "april"
    )
    quotas = {row["stratum_key"]: row["quota"] for row in records(table.read())}
    assert Counter(row["stratum_key"] for row in sample) == Counter(quotas)
