"""Production income model training and batch scoring of the subscriber base."""

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.errors import SourceError
from samplekit.functions.dates import Period
from samplekit.models import registry
from samplekit.models.inputs import LOG_INCOME
from samplekit.models.regressors import (
    DEFAULT_REGRESSOR_CONFIG,
    IncomeModel,
    predicted,
    split_train_test,
)
from samplekit.operators.ranks import bucket_index, approx_cut_points
from samplekit.plans.features import (
    base_features,
    build_features_per_period,
    build_line_labels,
    build_training_set,
)
from samplekit.runs import Run, job
from samplekit.sources.files import Folder
from samplekit.sources.scratch import materialise
from samplekit.sources.warehouse import Warehouse


def get_production_model(
    labelled_df: DataFrame, model_dir: str | None = None, version: int | None = None
) -> IncomeModel | None:
    """Load the model from ``model_dir`` if given, or fit one as ``income_train_and_score`` does."""
    if model_dir is None:
        return split_train_test(labelled_df).fit()
    return registry.load_scoring_model(
        Folder(labelled_df.sparkSession, model_dir), version
    )[0]


@job
def income_train(
    spark: SparkSession,
    data_dir: str,
    *,
    setting: str = DEFAULT_REGRESSOR_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Train an income model and register it in ``output_dir`` with its test metrics.

    The model is promoted only if it roughly matches or beats both the baseline and the production
    model. Returns its predictions on the test set.
    """
    run = Run(spark, "income_train", output_dir)
    split = split_train_test(build_training_set(Warehouse(spark, data_dir)))
    if not split.n_train:
        raise SourceError("there are no labelled lines to train on")
    model = split.fit(setting)
    registry.register(run, model, split)
    predictions_df = model.predict(split.test)
    return predictions_df.selectExpr(
        "msisdn", f"{LOG_INCOME} AS log_income", "prediction"
    )


@job
def income_score(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    version: int | None = None,
    period: Period = defaults.SCORING_PERIOD,
    monthly_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every account with a model registered in ``model_dir``, and overwrite ``scores``.

    ``version`` defaults to the latest one that passed validation. If ``monthly_path`` points to the
    table written by ``monthly_usage`` or its streaming job, no raw events are read.
    """
    run = Run(spark, "income_score", output_dir)
    warehouse = Warehouse(spark, data_dir, monthly_path=monthly_path)
    model, version = registry.load_scoring_model(Folder(spark, model_dir), version)
    incomes_df = materialise(_predict_incomes(model, base_features(warehouse, period)))
    scores_df = _compute_scores(incomes_df, build_line_labels(warehouse))
    return run.publish(
        "scores", scores_df, model_dir=model_dir, model_version=version, period=period
    )


@job
def income_train_and_score(
    spark: SparkSession,
    data_dir: str,
    *,
    setting: str = DEFAULT_REGRESSOR_CONFIG,
    period: Period = defaults.SCORING_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and register an income model, then predict each account's income and income decile.

    The model is reloaded from storage before scoring, so the scores match the registered version.
    A validation failure is recorded in the table metadata and the log, and ``income_score`` will
    not use that version. Scores are null if there are no training labels.
    """
    run = Run(spark, "income_train_and_score", output_dir)
    warehouse = Warehouse(spark, data_dir)
    label_period_df, scoring_df = build_features_per_period(
        warehouse, defaults.LABEL_PERIOD, period
    )
    split = split_train_test(build_training_set(warehouse, label_period_df))
    metadata = {"model_dir": None, "model_version": None, "period": period}
    if split.n_train:
        release = registry.register(run, split.fit(setting), split)
        metadata.update(model_dir=run.folder.path, model_version=release.version)
        metadata["promoted"] = release.promoted
    else:
        run.record("no_model", warn=True, n_train=0)
    incomes_df = _predict_incomes(
        registry.load(run.folder, metadata["model_version"]), scoring_df
    )
    return run.publish("scores", _compute_scores(incomes_df, split.lines), **metadata)


def _predict_incomes(model: IncomeModel | None, features_df: DataFrame) -> DataFrame:
    return predicted(model, features_df).selectExpr(
        "msisdn", "exp(prediction) AS predicted_income"
    )


def _compute_scores(incomes_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Add the decile and ``labelled`` flag. Materialise ``incomes_df`` first: it is read twice."""
    boundaries = approx_cut_points(incomes_df, "predicted_income", 10)
    decile_expr = (
        f"1 + {bucket_index('predicted_income', boundaries)}"
        if boundaries
        else "int(NULL)"
    )
    return incomes_df.join(
        labelled_df.select("msisdn", "nik"), "msisdn", "left"
    ).selectExpr(
        "msisdn",
        "predicted_income",
        f"{decile_expr} AS income_decile",
        "nik IS NOT NULL AS labelled",
    )
