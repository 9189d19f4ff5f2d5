"""Tests that compare iterative and approximate jobs with exact brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil, comb, floor, sqrt
from statistics import mean, stdev

import pytest

from samplekit.plans.follow_ups import neyman_quotas
from samplekit.plans.identity_audits import approx_universe_size, identity_clusters
from samplekit.plans.income_analysis import bootstrap_income_interval
from samplekit.plans.quotas import capped_quota_reallocation
from samplekit.plans.usage import approx_usage_quantiles
from samplekit.plans.weighting import raking_weights
from tests import brute_force
from tests.support import run_reference_query, query, records, collect_sorted_tuples


@pytest.mark.parametrize(
    "job",
    [
        approx_universe_size,
        approx_usage_quantiles,
        bootstrap_income_interval,
        capped_quota_reallocation,
        identity_clusters,
        neyman_quotas,
        raking_weights,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert records(job(spark, empty_dir)) == []


def test_identity_clusters_match_connected_components(spark, any_dir, as_if_large):
    rows = run_reference_query(any_dir, "valid_registrations")
    edges = [(("line", row["msisdn"]), ("person", row["nik"])) for row in rows]
    expected = []
    for cluster in brute_force.components(edges):
        msisdns = sorted(
            node_id for node_type, node_id in cluster if node_type == "line"
        )
        expected += [
            (msisdn, msisdns[0], len(msisdns), len(cluster) - len(msisdns))
            for msisdn in msisdns
        ]
    assert collect_sorted_tuples(identity_clusters(spark, any_dir)) == sorted(expected)


def test_capped_quotas_preserve_sample_size(spark, any_dir):
    def index_by_cell(rows, column):
        return {(row["age_bin"], row["ses_category"]): row[column] for row in rows}

    cells = run_reference_query(any_dir, "quota_shortfall")
    targets = query(any_dir, "FROM quota_targets WHERE target_weight > 0").to_pylist()
    expected = brute_force.apportion_capped(
        index_by_cell(targets, "target_weight"),
        index_by_cell(cells, "available"),
        sum(cell["quota"] for cell in cells),
    )
    actual = collect_sorted_tuples(
        capped_quota_reallocation(spark, any_dir).drop("available")
    )
    assert actual == sorted(
        (*cell, *allocation) for cell, allocation in expected.items()
    )


def test_neyman_quotas_are_weighted_by_size_times_stddev(spark, any_dir):
    sizes = Counter(
        (r["brand"], r["ses_category"])
        for r in run_reference_query(any_dir, "sampling_frame")
    )
    labels = [
        row
        for row in run_reference_query(any_dir, "income_labels")
        if row["tax_year"] == 2025
    ]
    income_by_nik = {row["nik"]: row["annual_income"] for row in labels}
    incomes_by_cell = {cell: {} for cell in sizes}
    for row in query(any_dir, "FROM stored_sample").to_pylist():
        if (cell := (row["brand"], row["ses_category"])) in sizes and row[
            "nik"
        ] in income_by_nik:
            incomes_by_cell[cell][row["nik"]] = income_by_nik[row["nik"]]
    stddevs = {
        cell: stdev(incomes.values())
        for cell, incomes in incomes_by_cell.items()
        if len(incomes) >= 10
    }
    mean_stddev = mean(stddevs.values())
    weights = {
        c: n * round(1000 * stddevs.get(c, mean_stddev) / mean_stddev)
        for c, n in sizes.items()
    }
    expected = brute_force.apportion_capped(weights, sizes, ceil(sizes.total() / 5))

    actual = collect_sorted_tuples(
        neyman_quotas(spark, any_dir).select("brand", "ses_category", "quota")
    )
    assert actual == sorted((*cell, quota) for cell, (quota, _) in expected.items())


def test_raking_weights_match_row_level_fit(spark, any_dir):
    population = run_reference_query(any_dir, "sampling_frame")
    labelled_niks = {
        row["nik"] for row in run_reference_query(any_dir, "income_labels")
    }
    margins = ["brand", "age_bin", "neighborhood_tier_grouped", "ses_category"]
    expected = brute_force.rake(
        population, [row for row in population if row["nik"] in labelled_niks], margins
    )
    actual = collect_sorted_tuples(
        raking_weights(spark, any_dir).select("msisdn", "weight")
    )
    assert len(actual) == len(expected) > 0
    assert dict(actual) == pytest.approx(expected, rel=1e-9)


def test_universe_estimates_are_within_five_percent(spark, any_dir):
    exact_counts = {
        (r["brand"], r["dt_id"]): r
        for r in run_reference_query(any_dir, "trailing_universe_counts")
    }
    estimates = records(approx_universe_size(spark, any_dir))
    assert sorted((row["brand"], row["dt_id"]) for row in estimates) == sorted(
        exact_counts
    )
    for row in estimates:
        expected = exact_counts[row["brand"], row["dt_id"]]
        assert row["n_rows"] == expected["n_rows"]
        assert row["approx_lines"] == pytest.approx(
            expected["n_lines"], rel=0.05, abs=3
        )
        assert row["approx_people"] == pytest.approx(
            expected["n_people"], rel=0.05, abs=3
        )


def test_usage_percentiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    amounts_by_group = {}
    for event in run_reference_query(any_dir, "unique_events"):
        if event["event_ts"] and event["amount"] is not None:
            group_key = event["month_start"], event["event_type"]
            amounts_by_group.setdefault(group_key, []).append(event["amount"])
    estimates = collect_sorted_tuples(approx_usage_quantiles(spark, any_dir))
    assert len(set(estimates)) == 5 * len(amounts_by_group)
    for month, event_type, pct, n, amount in estimates:
        amounts = sorted(amounts_by_group[month, event_type])
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        assert n == len(amounts) and min_rank <= max_rank
        assert min_rank - 0.005 * n - 1 <= n * pct / 100 <= max_rank + 0.005 * n + 1


def exact_bootstrap_rank(n, quantile):
    """Return the lowest rank at which the exact CDF of the bootstrap median reaches `quantile`."""
    for rank in range(1, n + 1):
        p = rank / n
        success_counts = range(ceil(n / 2), n + 1)
        if (
            sum(comb(n, k) * p**k * (1 - p) ** (n - k) for k in success_counts)
            >= quantile
        ):
            return rank


def test_bootstrap_interval_matches_exact_distribution(spark, any_dir):
    labels = [
        row
        for row in run_reference_query(any_dir, "income_labels")
        if row["tax_year"] == 2025
    ]
    income_by_nik = {row["nik"]: row["annual_income"] for row in labels}
    incomes_by_ses = {}
    for row in query(
        any_dir, "SELECT DISTINCT ses_category, nik FROM stored_sample"
    ).to_pylist():
        if row["ses_category"] is not None and row["nik"] in income_by_nik:
            incomes_by_ses.setdefault(row["ses_category"], []).append(
                income_by_nik[row["nik"]]
            )

    intervals = collect_sorted_tuples(bootstrap_income_interval(spark, any_dir))
    assert [interval[0] for interval in intervals] == sorted(incomes_by_ses)
    for category, n, median, low, high in intervals:
        incomes = sorted(incomes_by_ses[category])

        def income_at_rank(rank, incomes=incomes):
            return incomes[min(max(rank, 1), len(incomes)) - 1]

        assert (n, median) == (len(incomes), income_at_rank(ceil(n / 2)))
        assert incomes[0] <= low <= median <= high <= incomes[-1]
        for bound, quantile in ((low, 0.025), (high, 0.975)):
            rank = exact_bootstrap_rank(n, quantile)
            assert income_at_rank(rank - 1) <= bound <= income_at_rank(rank + 1)
        if n >= 100:
            assert (
                income_at_rank(floor(n / 2 - 1.5 * sqrt(n)))
                <= low
                <= income_at_rank(ceil(n / 2 - 0.5 * sqrt(n)))
            )
            assert (
                income_at_rank(floor(n / 2 + 0.5 * sqrt(n)))
                <= high
                <= income_at_rank(ceil(n / 2 + 1.5 * sqrt(n)))
            )
