"""Test models against numpy where the fit is unique, and on held-out data where it is not.

All phone numbers, national IDs and incomes in these tests are synthetic.
"""

import json
from collections import Counter
from datetime import date, datetime, timezone
from math import ceil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from samplekit import defaults
from samplekit.errors import SourceError
from samplekit.models import baseline, products, reliability, scoring
from samplekit.models.applicability import model_applicability_report
from samplekit.models.propensity import match_propensity_model
from samplekit.models.regressors import split_train_test
from samplekit.models.segments import Segmentation, usage_segments
from samplekit.models.self_training import income_semi_supervised
from samplekit.models.tuning import income_model_tuning
from samplekit.plans.features import base_features, build_training_set
from samplekit.sources.tables import StoredTable
from samplekit.sources.warehouse import Warehouse
from tests.brute_force import DEVICES, NUMERIC, model_inputs, ridge_predictions
from tests.odd_tables import SKEWED_NIK, generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_reference_query,
    read_audit_entries,
    query,
    records,
    collect_sorted_tuples,
    write_warehouse,
)

MID_2025 = datetime(2025, 6, 1, tzinfo=timezone.utc)


def labelled_lines(data_dir):
    """Return the training table with ``actual`` log income and a numpy ``baseline`` prediction."""
    rows = run_reference_query(data_dir, "training_table")
    lines = (
        pd.DataFrame(rows).assign(baseline=ridge_predictions(rows)).set_index("msisdn")
    )
    return lines.assign(actual=np.log(lines["annual_income"])).sort_index()


def index_by_msisdn(df):
    return df.toPandas().set_index("msisdn", verify_integrity=True).sort_index()


def rmse(lines, predictions):
    return np.sqrt(
        ((lines["actual"] - predictions[lines.index]) ** 2).mean(skipna=False)
    )


@pytest.fixture(scope="module")
def medium_lines(medium_dir):
    return labelled_lines(medium_dir)


@pytest.fixture(scope="module")
def held_out(medium_lines):
    lines = medium_lines.query("split_name == 'test'")
    assert len(lines) >= 500
    return lines


@pytest.fixture(scope="module")
def other_test_labels_dir(tmp_path_factory):
    tables = generate_edge_case_tables()
    tables["provider_returns"] = [
        (
            (*row[:4], row[4] * 7 + 1, row[5])
            if str(row[1])[-1:] in "05" and row[4]
            else row
        )
        for row in tables["provider_returns"]
    ]
    return write_warehouse(tmp_path_factory.mktemp("relabelled"), tables, n_files=2)


@pytest.fixture(scope="module")
def one_label_each_dir(tmp_path_factory):
    """Write a warehouse with one training, one test and one unlabelled line, and no usage."""
    nik_by_msisdn = {
        "6281400000001": "0123450101900001",
        "6281400000002": "0123450101900005",
    }
    tables = {
        "subscriber_accounts": [
            (msisdn, *[None] * 5) for msisdn in [*nik_by_msisdn, "6281400000003"]
        ],
        "stored_sample": [
            (msisdn, nik, "brand_a", *[None] * 7, 1, date(2026, 1, 1))
            for msisdn, nik in nik_by_msisdn.items()
        ],
        "provider_returns": [
            (n, nik, 2025, "matched", 1000 * n, MID_2025)
            for n, nik in enumerate(nik_by_msisdn.values(), 1)
        ],
    }
    return write_warehouse(tmp_path_factory.mktemp("one_label"), tables)


def test_baseline_matches_exact_ridge_fit(spark, any_dir, out):
    expected = labelled_lines(any_dir)
    result = index_by_msisdn(
        baseline.income_baseline_model(spark, any_dir, output_dir=out)
    )
    assert result["split_name"].equals(expected["split_name"])
    np.testing.assert_allclose(result["log_income"], expected["actual"], rtol=1e-12)
    np.testing.assert_allclose(result["prediction"], expected["baseline"], rtol=1e-9)
    (coefficients_path,) = Path(out).glob("coefficients/[0-9]*.json")
    assert len(json.loads(coefficients_path.read_text())["slopes"]) == 11


def test_signal_importance_refits_without_each_feature_group(spark, any_dir):
    feature_groups = {
        "data": ["data_kb", "bundle_tier"],
        "device": DEVICES,
        "nothing": [],
        "revenue": ["arpu"],
        "roaming": ["roaming_events"],
        "tenure": ["tenure_days"],
        "topups": ["topup_count", "topup_amount"],
    }
    rows = run_reference_query(any_dir, "training_table")
    lines = labelled_lines(any_dir)
    splits = lines.groupby("split_name")
    result = collect_sorted_tuples(baseline.income_signal_importance(spark, any_dir))
    assert [row[0] for row in result] == list(feature_groups)
    for group, *metrics in result:
        features = [
            name for name in NUMERIC + DEVICES if name not in feature_groups[group]
        ]
        predictions = pd.Series(
            ridge_predictions(rows, features), [row["msisdn"] for row in rows]
        )
        rmses = [
            rmse(splits.get_group(split), predictions) for split in ("train", "test")
        ]
        assert metrics == pytest.approx([len(features), *rmses], rel=1e-9)


def test_validation_reports_metrics_per_segment(spark, any_dir):
    profiles = {
        row["msisdn"]: row for row in run_reference_query(any_dir, "base_profile")
    }
    test_set = labelled_lines(any_dir).query("split_name == 'test'")
    members = {("all", "all"): list(test_set.index)}
    for dimension in (
        "province",
        "age_bin",
        "neighborhood_tier_grouped",
        "ses_category",
    ):
        for msisdn in test_set.index:
            members.setdefault(
                (dimension, profiles.get(msisdn, {}).get(dimension)), []
            ).append(msisdn)

    result = collect_sorted_tuples(baseline.model_validation_by_segment(spark, any_dir))
    assert len(result) == len(members)
    for dimension, value, *metrics in result:
        lines = test_set.loc[members[dimension, value]]
        labels = lines["actual"]
        segment_rmse = rmse(lines, lines["baseline"])
        r_squared = (
            1 - segment_rmse**2 / labels.var(ddof=0) if labels.nunique() > 1 else np.nan
        )
        mae = (labels - lines["baseline"]).abs().mean()
        expected = [
            len(lines),
            labels.mean(),
            lines["baseline"].mean(),
            segment_rmse,
            mae,
            r_squared,
        ]
        np.testing.assert_allclose(np.array(metrics, dtype=float), expected, rtol=1e-7)


def test_registered_model_beats_baseline_and_loads_for_scoring(
    spark, medium_dir, held_out, out
):
    test_predictions = index_by_msisdn(
        scoring.income_train(spark, medium_dir, output_dir=out)
    )
    test_rmse = rmse(held_out, test_predictions["prediction"])
    assert test_rmse < rmse(held_out, held_out["baseline"])
    model_card = json.loads(Path(out, "model_cards/00001.json").read_text())
    assert model_card["metrics"]["test"]["rmse"] == pytest.approx(test_rmse)
    assert model_card["features"] == [*NUMERIC, "device_segment"]

    scores = index_by_msisdn(scoring.income_score(spark, medium_dir, model_dir=out))
    scoring_rmse = rmse(held_out, np.log(scores["predicted_income"]))
    assert scoring_rmse <= 1.15 * rmse(held_out, held_out["baseline"])
    with pytest.raises(SourceError):
        scoring.income_score(spark, medium_dir, model_dir=out, version=2)


def test_scoring_assigns_income_and_exact_decile_to_every_account(spark, odd_dir, out):
    for version, setting in enumerate(["curved_ridge", "shallow_forest"], start=1):
        scores = scoring.income_train_and_score(
            spark, odd_dir, setting=setting, output_dir=out
        )
        scores = index_by_msisdn(scores)
        incomes = scores["predicted_income"]
        assert len(scores) == len(query(odd_dir, "FROM subscriber_accounts"))
        assert np.isfinite(incomes).all() and (incomes > 0).all()
        expected_deciles = 1 + 10 * (incomes.rank(method="min") - 1) // len(scores)
        assert (scores["income_decile"] == expected_deciles).all()
        assert list(scores.query("labelled").index) == list(
            labelled_lines(odd_dir).index
        )
        assert StoredTable(spark, f"{out}/scores").notes["model_version"] == version


def test_total_weight_of_placeholder_nik_is_capped(spark, odd_dir):
    train_set = index_by_msisdn(
        split_train_test(build_training_set(Warehouse(spark, odd_dir))).train
    )
    is_placeholder = train_set["nik"] == SKEWED_NIK
    assert is_placeholder.sum() > 30
    assert train_set[is_placeholder]["weight"].sum() == pytest.approx(10)
    assert set(train_set[~is_placeholder]["weight"]) == {1}


def test_tuning_evaluates_best_candidate_on_test_set(
    spark, medium_dir, medium_lines, held_out, out
):
    report = income_model_tuning(spark, medium_dir, output_dir=out).toPandas()
    assert (
        list(report["candidate_no"]) == [1, 2, 3, 4, 5, 6]
        and report["setting"].is_unique
    )
    assert set(report["n_test"]) == {len(held_out)}
    assert set(report["n_train"]) == {len(medium_lines) - len(held_out)}
    assert list(report.index[report["chosen"]]) == [report["cv_rmse"].idxmin()]
    assert report["test_rmse"].notna().equals(report["chosen"])
    assert report["test_rmse"].max() <= 1.05 * rmse(held_out, held_out["baseline"])
    assert Path(out, "model_cards/00001.json").exists()


def test_band_accuracy_meets_baseline_within_tolerance(
    spark, medium_dir, medium_lines, held_out
):
    incomes = sorted(medium_lines.query("split_name == 'train'")["annual_income"])
    thresholds = [incomes[ceil(len(incomes) * tercile / 3) - 1] for tercile in (1, 2)]
    bands = np.array(["low", "mid", "high"])
    true_bands = bands[np.searchsorted(thresholds, held_out["annual_income"])]
    baseline_bands = bands[np.searchsorted(thresholds, np.exp(held_out["baseline"]))]

    result = index_by_msisdn(products.income_band_classifier(spark, medium_dir))
    probabilities = result[["p_low", "p_mid", "p_high"]].to_numpy()
    assert list(result["actual_band"]) == list(true_bands)
    assert list(result["predicted_band"]) == list(bands[probabilities.argmax(axis=1)])
    assert probabilities.min() >= 0 and np.allclose(
        probabilities.sum(axis=1), 1, atol=1e-9
    )
    assert (result["predicted_band"] == true_bands).mean() >= (
        baseline_bands == true_bands
    ).mean() - 0.05


def test_calibration_preserves_order_and_mean(spark, any_dir):
    result = index_by_msisdn(products.calibrated_incomes(spark, any_dir))
    np.testing.assert_allclose(
        result["score"], labelled_lines(any_dir)["baseline"], rtol=1e-9
    )
    assert result.sort_values("score")["calibrated_income"].is_monotonic_increasing
    assert (result["calibrated_income"] > 0).all()
    train_set = result.query("split_name == 'train'")
    assert train_set["calibrated_income"].mean() == pytest.approx(
        train_set["annual_income"].mean()
    )


def test_calibration_holds_in_each_quintile(spark, medium_dir):
    train_set = index_by_msisdn(products.calibrated_incomes(spark, medium_dir)).query(
        "split_name == 'train'"
    )
    quintiles = train_set.sort_values("score").groupby(
        np.arange(len(train_set)) * 5 // len(train_set)
    )
    ratios = quintiles["calibrated_income"].mean() / quintiles["annual_income"].mean()
    assert ratios.between(0.9, 1.1).all()


def test_self_training_uses_unlabelled_lines(
    spark, medium_dir, medium_lines, held_out, out
):
    result = index_by_msisdn(income_semi_supervised(spark, medium_dir, output_dir=out))
    assert np.isfinite(result["prediction"]).all()
    assert result.query("line_role != 'unlabelled'")["line_role"].equals(
        medium_lines["split_name"]
    )
    test_rmse = rmse(held_out, result["prediction"])
    assert test_rmse <= 1.1 * rmse(held_out, held_out["baseline"])
    (audit_entry,) = read_audit_entries(out, "test_rmse")
    assert audit_entry["with_unlabelled"] == pytest.approx(test_rmse)
    assert audit_entry["without_unlabelled"] != pytest.approx(test_rmse)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (baseline.income_baseline_model, ["msisdn", "prediction"]),
        (scoring.income_train_and_score, ["msisdn", "predicted_income"]),
        (income_model_tuning, ["candidate_no", "cv_rmse", "chosen"]),
        (products.income_band_classifier, ["msisdn", "p_low", "p_mid", "p_high"]),
        (products.calibrated_incomes, ["msisdn", "calibrated_income"]),
        (income_semi_supervised, ["msisdn", "prediction"]),
    ],
)
def test_held_out_labels_do_not_leak(
    spark, odd_dir, other_test_labels_dir, job, columns
):
    expected = records(job(spark, odd_dir).select(*columns))
    assert expected
    assert_same_rows(
        records(job(spark, other_test_labels_dir).select(*columns)), expected
    )


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (baseline.income_baseline_model, "exp(prediction)", [1000, 1000]),
        (scoring.income_train_and_score, "predicted_income", [1000, 1000, 1000]),
        (income_model_tuning, "cv_rmse", [None] * 6),
        (products.income_band_classifier, "p_low", [1]),
        (products.calibrated_incomes, "calibrated_income", [1000, 1000]),
        (income_semi_supervised, "exp(prediction)", [1000, 1000, 1000]),
        (usage_segments, "segment + distance", [1, 1, 1]),
        (model_applicability_report, "int(trusted)", [0, 0, 0]),
    ],
)
def test_jobs_handle_single_training_row(
    spark, one_label_each_dir, job, column, expected
):
    result = collect_sorted_tuples(job(spark, one_label_each_dir).selectExpr(column))
    assert [value for (value,) in result] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (baseline.income_baseline_model, "prediction"),
        (baseline.income_signal_importance, "test_rmse"),
        (scoring.income_train_and_score, "income_decile"),
        (income_model_tuning, "test_rmse"),
        (products.calibrated_incomes, "calibrated_income"),
        (income_semi_supervised, "prediction"),
        (match_propensity_model, "match_probability"),
    ],
)
def test_results_are_null_without_training_rows(spark, tmp_path, job, column):
    tables = generate_edge_case_tables()
    tables["stored_sample"] = [
        row for row in tables["stored_sample"] if str(row[1]).endswith("5")
    ]
    result = collect_sorted_tuples(
        job(spark, write_warehouse(tmp_path, tables)).select(column)
    )
    assert set(result) == {(None,)}


@pytest.mark.parametrize(
    "job",
    [
        baseline.model_validation_by_segment,
        products.income_band_classifier,
        usage_segments,
        model_applicability_report,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert records(job(spark, empty_dir)) == []


def test_match_propensity_beats_base_rate(spark, medium_dir):
    examples = query(
        medium_dir,
        """SELECT DISTINCT nik, brand, province, user_persona, age_bin, neighborhood_tier_grouped,
                  ses_category, nik[-1] IN ('0', '5') AS held_out,
                  EXISTS (FROM provider_returns r WHERE r.nik = s.nik AND match_status = 'matched')
                      AS matched
           FROM stored_sample s WHERE nik IS NOT NULL""",
    ).to_pandas()
    outcomes = dict(examples.query("held_out")[["nik", "matched"]].to_numpy())
    lines = run_reference_query(medium_dir, "sampling_frame")
    expected_matches = {line["msisdn"]: outcomes.get(line["nik"]) for line in lines}

    result = index_by_msisdn(match_propensity_model(spark, medium_dir))
    assert result["held_out_match"].to_dict() == expected_matches
    assert result["match_probability"].between(0, 1).all()
    assert result.groupby("stratum_key")["match_probability"].nunique().max() == 1
    test_set = result.dropna()
    assert len(test_set) >= 500
    brier_score = (
        (test_set["held_out_match"] - test_set["match_probability"]) ** 2
    ).mean()
    base_rate = examples.query("not held_out")["matched"].mean()
    assert brier_score <= 0.95 * ((test_set["held_out_match"] - base_rate) ** 2).mean()


def test_match_propensity_is_zero_without_matches(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path, generate_edge_case_tables() | {"provider_returns": []}
    )
    assert set(
        index_by_msisdn(match_propensity_model(spark, data_dir))["match_probability"]
    ) == {0}


def test_usage_segments_are_compact_and_reusable(spark, any_dir, out):
    features = sorted(
        run_reference_query(any_dir, "subscriber_features"),
        key=lambda row: row["msisdn"],
    )
    points = model_inputs(features, NUMERIC[:6])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    result = index_by_msisdn(usage_segments(spark, any_dir, output_dir=out))
    labels = result["segment"].to_numpy() - 1
    assert set(labels) == set(range(6))

    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (np.diff(centroids[:, 0]) >= -1e-9).all()
    np.testing.assert_allclose(
        result["distance"], distances[np.arange(len(labels)), labels], atol=1e-6
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (result["distance"] ** 2).sum() <= 1.5 * min(
        k_means_cost(points, n) for n in range(20)
    )

    reassigned_df = Segmentation.load(spark, out).assign(
        base_features(Warehouse(spark, any_dir))
    )
    assert index_by_msisdn(reassigned_df).equals(result)


def k_means_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 6, replace=False
    )
    for _ in range(30):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == segment].mean(axis=0) for segment in set(labels)]
        )
    return squared_distances.min(axis=1).sum()


@pytest.mark.parametrize("n_points", [3, 6])
def test_few_distinct_points_each_get_a_segment(spark, tmp_path, n_points):
    # The points cluster at very different scales, so random initialisation can miss some.
    volumes = [0] * 40 + [
        10**12,
        10**12 + 10**9,
        10**12 + 10**6,
        10**12 + 10**3,
        10**12 + 10,
    ]
    volumes = volumes[: 39 + n_points]
    tables = {
        "subscriber_accounts": [(str(n), *[None] * 5) for n in range(len(volumes))],
        "usage_events": [
            (n, str(n), MID_2025, MID_2025, "data", 0, volume, None, None, None)
            for n, volume in enumerate(volumes)
        ],
    }
    result = index_by_msisdn(usage_segments(spark, write_warehouse(tmp_path, tables)))
    assert set(result["segment"]) == set(range(1, n_points + 1))
    assert result["distance"].max() < 1e-9


def test_applicability_flags_outliers_minors_and_low_label_coverage(
    spark, medium_dir, out
):
    result = index_by_msisdn(
        model_applicability_report(spark, medium_dir, output_dir=out)
    )
    assert len(result) == len(query(medium_dir, "FROM subscriber_accounts"))
    assert result["trusted"].equals(
        result["line_doubts"].isna() & result["segment_doubts"].isna()
    )
    assert 0.2 < result["trusted"].mean() < 0.9
    top_usage_line = min(
        run_reference_query(medium_dir, "heavy_usage_lines"),
        key=lambda row: row["rank_no"],
    )
    assert (
        "unlike_labelled_lines" in result.loc[top_usage_line["msisdn"], "line_doubts"]
    )
    assert not result.query("age_bin == '<18' or segment_label_rate < 0.3")[
        "trusted"
    ].any()
    segments = StoredTable(spark, f"{out}/segments").read().toPandas()
    assert segments["n_lines"].sum() == len(result)


def deciles(values, reference):
    """Return each value's decile (1 to 10) in the ``reference`` distribution."""
    thresholds = np.sort(reference)[
        [ceil(len(reference) * decile / 10) - 1 for decile in range(1, 10)]
    ]
    return 1 + np.searchsorted(thresholds.round(9), np.round(values, 9))


def production_scores(spark, data_dir, period):
    scores = index_by_msisdn(
        scoring.income_train_and_score(spark, data_dir, period=period)
    )
    return np.log(scores["predicted_income"])


def test_lift_counts_top_earners_per_decile(spark, any_dir):
    scores = production_scores(spark, any_dir, defaults.LABEL_PERIOD)
    lines = labelled_lines(any_dir).assign(score=scores)
    train_set = lines.query("split_name == 'train'")
    test_set = lines.query("split_name == 'test'")
    is_top_earner = (
        test_set["annual_income"]
        > np.sort(train_set["annual_income"])[ceil(4 * len(train_set) / 5) - 1]
    )
    by_decile = is_top_earner.groupby(deciles(test_set["score"], train_set["score"]))
    result = (
        reliability.income_decile_lift(spark, any_dir).toPandas().sort_values("decile")
    )
    assert dict(zip(result["decile"], result["n_lines"])) == by_decile.size().to_dict()
    np.testing.assert_allclose(result["lift"], by_decile.mean() / is_top_earner.mean())
    cumulative_gain = by_decile.sum()[::-1].cumsum()[::-1] / is_top_earner.sum()
    np.testing.assert_allclose(result["captured_share"], cumulative_gain)


def test_intervals_reach_nominal_coverage_on_held_out_data(
    spark, medium_dir, held_out, out
):
    options = {"period": defaults.LABEL_PERIOD, "output_dir": out}
    intervals = index_by_msisdn(
        reliability.income_prediction_intervals(spark, medium_dir, **options)
    )
    people = (
        held_out[held_out["nik"].str.endswith("5")]
        .drop_duplicates("nik")
        .join(intervals)
    )
    coverage = (
        people["annual_income"]
        .between(people["income_low"], people["income_high"])
        .mean()
    )
    assert coverage == pytest.approx(0.8, abs=0.07)
    assert read_audit_entries(out, "calibrated")[0]["test"]["covered"] == pytest.approx(
        coverage
    )


def test_intervals_contain_prediction_for_every_edge_case_account(spark, odd_dir):
    intervals = records(reliability.income_prediction_intervals(spark, odd_dir))
    assert len(intervals) == len(query(odd_dir, "FROM subscriber_accounts"))
    assert all(
        0 < r["income_low"] < r["predicted_income"] < r["income_high"]
        for r in intervals
    )
    scores = production_scores(spark, odd_dir, defaults.SCORING_PERIOD)
    log_predictions = {r["msisdn"]: np.log(r["predicted_income"]) for r in intervals}
    assert log_predictions == pytest.approx(scores.to_dict())


def test_interval_bounds_are_null_with_insufficient_calibration_data(
    spark, one_label_each_dir
):
    intervals_df = reliability.income_prediction_intervals(spark, one_label_each_dir)
    assert (
        collect_sorted_tuples(intervals_df.select("income_low", "income_high"))
        == [(None, None)] * 3
    )


def test_migration_counts_decile_transitions(spark, odd_dir):
    periods = (defaults.LABEL_PERIOD, defaults.SCORING_PERIOD)
    old_scores, new_scores = (
        production_scores(spark, odd_dir, period) for period in periods
    )
    transitions = Counter(
        zip(deciles(old_scores, old_scores), deciles(new_scores, old_scores))
    )
    result = collect_sorted_tuples(
        reliability.income_score_migration(spark, odd_dir).drop("share")
    )
    assert result == sorted((*transition, n) for transition, n in transitions.items())


@pytest.mark.parametrize(
    "job",
    [
        reliability.income_decile_lift,
        reliability.income_prediction_intervals,
        reliability.income_score_migration,
    ],
)
def test_reliability_reports_are_empty_for_empty_input(spark, empty_dir, job):
    assert records(job(spark, empty_dir)) == []
