"""Test model promotion checks and the learning curve. All incomes are synthetic."""

import json
from hashlib import sha256
from math import ceil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from samplekit.errors import SourceError
from samplekit.models import regressors
from samplekit.models.inputs import LINEAR_INPUTS
from samplekit.models.releases import (
    label_learning_curve,
    model_release_run,
    release_model,
)
from samplekit.models.scoring import income_score, income_train, income_train_and_score
from samplekit.plans.provider_files import label_table_upsert
from samplekit.sources.tables import StoredTable
from tests.brute_force import ridge_predictions
from tests.made_up import (
    make_account,
    answer,
    make_call_event,
    utc_datetime,
    number,
    person,
    sampled,
)
from tests.support import (
    crash_before_publishing,
    run_reference_query,
    records,
    collect_sorted_tuples,
    write_warehouse,
)


@pytest.fixture(scope="module")
def earners_dir(tmp_path_factory):
    """Write a warehouse where income is proportional to spend.

    Labels arrive in March, followed by one correction and one withdrawal in April.
    """
    line_ids = range(1, 81)
    label_updates = {1: "", 2: "2222"}
    tables = {
        "subscriber_accounts": [make_account(n) for n in line_ids],
        "usage_events": [
            make_call_event(n, n, utc_datetime(6, 1, 2025), 1200 * n) for n in line_ids
        ],
        "stored_sample": [sampled(n, 1) for n in line_ids],
        "provider_returns": [
            answer(n, n, 1000 * n, utc_datetime(3, 1)) for n in line_ids
        ],
        "provider_lines": [
            (n, "a.txt", utc_datetime(4, 1), f"{'a' * 64}|{person(n)}|2025|{income}|")
            for n, income in label_updates.items()
        ],
    }
    return write_warehouse(tmp_path_factory.mktemp("earners"), tables)


def error(lines, prediction_col):
    test_set = lines.query("split_name == 'test'")
    return np.sqrt(
        ((np.log(test_set["annual_income"]) - test_set[prediction_col]) ** 2).mean()
    )


def test_worse_model_or_interrupted_run_is_not_promoted(
    spark, earners_dir, out, monkeypatch
):
    underfit_config = regressors.RegressorConfig(
        "flat", "ridge", LINEAR_INPUTS, {"regParam": 1000.0}
    )
    monkeypatch.setitem(regressors.REGRESSOR_CONFIGS, "flat", underfit_config)
    income_train(spark, earners_dir, setting="flat", output_dir=out)
    with pytest.raises(SourceError, match="passed validation"):
        income_score(spark, earners_dir, model_dir=out)
    income_train(spark, earners_dir, output_dir=out)
    income_train_and_score(spark, earners_dir, setting="flat", output_dir=out)
    metadata = StoredTable(spark, f"{out}/scores").notes
    assert (metadata["model_version"], metadata["promoted"]) == (3, False)
    with crash_before_publishing("model_cards/00004.json"):
        income_train(spark, earners_dir, output_dir=out)
    income_score(spark, earners_dir, model_dir=out, output_dir=out)
    assert StoredTable(spark, f"{out}/scores").notes["model_version"] == 2


def test_each_version_trains_on_point_in_time_labels(spark, earners_dir, tmp_path, out):
    with crash_before_publishing("model_cards/00003.json"):
        model_release_run(spark, earners_dir, output_dir=out)
    result = model_release_run(spark, earners_dir, output_dir=out).toPandas()
    (_, v2), (_, v3) = result.set_index("msisdn").sort_index().groupby("version_no")
    assert (len(v2), len(v3)) == (80, 79) and number(1) not in v3.index
    assert [version["annual_income"][number(2)] for version in (v2, v3)] == [2000, 2222]
    assert v2["promoted"].all() and v2["incumbent"].isna().all()
    assert v3["incumbent"].equals(v2["candidate"][v3.index])
    cards = [
        json.loads(path.read_text())
        for path in sorted(Path(out).glob("model_cards/0*.json"))
    ]
    assert [card["incumbent"] for card in cards] == [None, None, 2] and not cards[0][
        "promoted"
    ]
    assert "formal earners only" in cards[2]["scope"]

    label_table_upsert(spark, earners_dir, output_dir=str(tmp_path))
    standalone_df = release_model(
        spark, earners_dir, labels_path=str(tmp_path / "labels"), margin=0
    )
    assert collect_sorted_tuples(
        standalone_df.select("msisdn", "annual_income")
    ) == list(v3["annual_income"].items())
    assert set(collect_sorted_tuples(standalone_df.select("promoted"))) == {(False,)}


def test_promotion_decisions_match_rmse_threshold(spark, small_dir):
    for _, lines in (
        model_release_run(spark, small_dir).toPandas().groupby("version_no")
    ):
        max_rmse = 1.05 * np.nanmin(
            [error(lines, "baseline"), error(lines, "incumbent")]
        )
        assert set(lines["promoted"]) == {error(lines, "candidate") <= max_rmse}
        assert lines["msisdn"].is_unique and np.isfinite(lines["candidate"]).all()


def test_learning_curve_samples_people_in_hash_order(spark, any_dir):
    rows = run_reference_query(any_dir, "training_table")
    test_rows = [row for row in rows if row["split_name"] == "test"]
    train_niks = {row["nik"] for row in rows if row["split_name"] == "train"}
    ordered_niks = sorted(
        train_niks, key=lambda nik: sha256(f"{nik}||audit-1".encode()).hexdigest()
    )
    curve = collect_sorted_tuples(label_learning_curve(spark, any_dir))
    assert [step[0] for step in curve] == [10, 20, 40, 60, 80, 100]
    for pct, *metrics, model_rmse in curve:
        sampled_niks = ordered_niks[: ceil(len(ordered_niks) * pct / 100)]
        lines = [row for row in rows if row["nik"] in sampled_niks] + test_rows
        baseline_rmse = error(
            pd.DataFrame(lines).assign(fit=ridge_predictions(lines)), "fit"
        )
        assert metrics == pytest.approx(
            [
                len(sampled_niks),
                len(lines) - len(test_rows),
                len(test_rows),
                baseline_rmse,
            ]
        )
        assert np.isfinite(model_rmse)


def test_no_labels_gives_no_release_and_null_learning_curve(spark, empty_dir):
    assert records(model_release_run(spark, empty_dir)) == []
    steps = collect_sorted_tuples(
        label_learning_curve(spark, empty_dir).drop("label_pct")
    )
    assert steps == [(0, 0, 0, None, None)] * 6
