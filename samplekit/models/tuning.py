"""Income model selection by cross-validation."""

from collections.abc import Sequence
from itertools import product
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from samplekit.concurrency import parallel_map
from samplekit.models.registry import register
from samplekit.models.regressors import (
    REGRESSOR_CONFIGS,
    RegressorConfig,
    split_train_test,
)
from samplekit.operators.rows import categories
from samplekit.plans.features import build_training_set
from samplekit.runs import Run, job
from samplekit.sources.warehouse import Warehouse

_REPORT_SCHEMA = pa.schema(
    {
        "candidate_no": pa.int32(),
        "setting": pa.string(),
        "n_train": pa.int64(),
        "n_test": pa.int64(),
        "cv_rmse": pa.float64(),
        "chosen": pa.bool_(),
        "test_rmse": pa.float64(),
    }
)


def cross_validate(
    train_df: DataFrame, configs: Sequence[RegressorConfig], n_folds: int
) -> dict[str, float]:
    """Return each config's pooled out-of-fold RMSE, or ``{}`` if fewer than two folds have rows.

    Folds are grouped by person to prevent leakage, since a person's lines share the same label.
    """
    fold_expr = f"pmod(xxhash64(nik), {n_folds})"
    folds = categories(train_df, fold_expr)
    if len(folds) < 2:
        return {}

    def evaluate_fold(trial: tuple[RegressorConfig, int]) -> dict:
        config, fold = trial
        model = config.fit(train_df.filter(f"{fold_expr} <> {fold}"))
        return {
            "setting": config,
            **model.evaluate(train_df.filter(f"{fold_expr} = {fold}")),
        }

    results = parallel_map(
        train_df.sparkSession, evaluate_fold, product(configs, folds)
    )

    def compute_pooled_rmse(config: RegressorConfig) -> float:
        fold_results = [result for result in results if result["setting"] is config]
        squared_error = sum(
            result["n"] * result["rmse"] ** 2 for result in fold_results
        )
        return sqrt(squared_error / sum(result["n"] for result in fold_results))

    return {config.name: compute_pooled_rmse(config) for config in configs}


@job
def income_model_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Cross-validate the candidate models, then refit, test and register the best one.

    The test set is used only once, after model selection, so its error is an unbiased estimate.
    """
    run = Run(spark, "income_model_tuning", output_dir)
    split = split_train_test(build_training_set(Warehouse(spark, data_dir)))
    cv_errors = cross_validate(split.train, list(REGRESSOR_CONFIGS.values()), n_folds)
    best_name, test_rmse = min(cv_errors, key=cv_errors.get, default=None), None
    if best_name:
        release = register(
            run, split.fit(best_name), split, cv_rmse=cv_errors[best_name]
        )
        test_rmse = release.metrics["test"]["rmse"]

    report = [
        {
            "candidate_no": candidate_no,
            "setting": str(config),
            "n_train": split.n_train,
            "n_test": split.n_test,
            "cv_rmse": cv_errors.get(name),
            "chosen": name == best_name,
            "test_rmse": test_rmse if name == best_name else None,
        }
        for candidate_no, (name, config) in enumerate(
            REGRESSOR_CONFIGS.items(), start=1
        )
    ]
    return spark.createDataFrame(pa.Table.from_pylist(report, _REPORT_SCHEMA))
