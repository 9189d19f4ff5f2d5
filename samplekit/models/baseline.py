"""Linear baseline for benchmarking income models, with segment validation and feature ablation."""

from pyspark.sql import DataFrame, SparkSession

from samplekit.functions.sql import (
    literal,
    named_columns,
    explode_records,
    unpivot_columns,
)
from samplekit.models.inputs import (
    DEVICE_INPUTS,
    IS_TEST,
    IS_TRAIN,
    LINEAR_INPUTS,
    LOG_INCOME,
)
from samplekit.models.ridge import LinearFit, fit_ridge, income_moments, rmse
from samplekit.plans.features import build_training_set
from samplekit.plans.frame import profiles
from samplekit.runs import Run, job
from samplekit.sources.scratch import materialise
from samplekit.sources.warehouse import Warehouse

SIGNAL_FAMILIES = {
    "nothing": (),
    "revenue": ("arpu",),
    "data": ("data_kb", "bundle_tier"),
    "roaming": ("roaming_events",),
    "topups": ("topup_count", "topup_amount"),
    "tenure": ("tenure_days",),
    "device": tuple(DEVICE_INPUTS),
}

VALIDATION_DIMENSIONS = (
    "province",
    "age_bin",
    "neighborhood_tier_grouped",
    "ses_category",
)


def fit_baseline(labelled_df: DataFrame) -> LinearFit:
    """Fit the baseline on the training split of the labelled lines."""
    return fit_ridge(
        income_moments(labelled_df.filter(IS_TRAIN), LINEAR_INPUTS), LINEAR_INPUTS
    )


@job
def income_baseline_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit a ridge regression of log income on the features and score every labelled line.

    The coefficients are stored under ``coefficients``, one file per run.
    """
    run = Run(spark, "income_baseline_model", output_dir)
    labelled_df = materialise(build_training_set(Warehouse(spark, data_dir)))
    model = fit_baseline(labelled_df)
    run.folder.create_json(f"coefficients/{run.run_id}.json", vars(model))
    return labelled_df.selectExpr(
        "msisdn",
        "split_name",
        f"{LOG_INCOME} AS log_income",
        f"{model.prediction} AS prediction",
    )


@job
def model_validation_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's error metrics on the test split, overall and by demographic segment."""
    warehouse = Warehouse(spark, data_dir)
    labelled_df = materialise(build_training_set(warehouse))
    test_predictions = labelled_df.filter(IS_TEST).selectExpr(
        "msisdn",
        f"{LOG_INCOME} AS actual",
        f"{fit_baseline(labelled_df).prediction} AS predicted",
    )
    mse_expr = "avg(pow(actual - predicted, 2))"
    r_squared_expr = f"1 - try_divide({mse_expr}, var_pop(actual))"
    metrics = named_columns(
        n="count(*)",
        mean_actual="avg(actual)",
        mean_predicted="avg(predicted)",
        rmse=f"sqrt({mse_expr})",
        mae="avg(abs(actual - predicted))",
        r_squared=f"if(min(actual) < max(actual), {r_squared_expr}, NULL)",
    )
    return (
        test_predictions.filter("predicted IS NOT NULL")
        .join(profiles(warehouse.focused_on(test_predictions)), "msisdn", "left")
        .selectExpr("*", "'all' AS `all`")
        .select("actual", "predicted", unpivot_columns(["all", *VALIDATION_DIMENSIONS]))
        .groupBy("dimension", "value")
        .agg(*metrics)
    )


@job
def income_signal_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the baseline without each feature group; the increase in error is its importance.

    All models are fitted from a single pass over the data and evaluated in a second pass.
    """
    labelled_df = materialise(build_training_set(Warehouse(spark, data_dir)))
    train_moments = income_moments(labelled_df.filter(IS_TRAIN), LINEAR_INPUTS)
    ablations = []
    for family, excluded_inputs in SIGNAL_FAMILIES.items():
        model = fit_ridge(
            train_moments,
            {name: name for name in LINEAR_INPUTS if name not in excluded_inputs},
        )
        ablations.append(
            {
                "left_out": literal(family),
                "n_inputs": literal(len(model.inputs)),
                "train_rmse": rmse(model.prediction, IS_TRAIN),
                "test_rmse": rmse(model.prediction, IS_TEST),
            }
        )
    inputs = labelled_df.select(
        "split_name", "annual_income", *named_columns(**LINEAR_INPUTS)
    )
    return inputs.select(explode_records(ablations))
