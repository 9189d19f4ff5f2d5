"""Business-facing income predictions: income bands and calibrated currency amounts."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession

from samplekit.functions.sql import first_match, literal, named_columns
from samplekit.models.baseline import fit_baseline
from samplekit.models.inputs import IS_TRAIN, with_feature_vector
from samplekit.models.regressors import (
    DEFAULT_REGRESSOR_CONFIG,
    REGRESSOR_CONFIGS,
    split_train_test,
)
from samplekit.operators.ranks import cut_points, bucket_index
from samplekit.operators.rows import collect_aggregates
from samplekit.plans.features import build_training_set
from samplekit.runs import job
from samplekit.sources.scratch import materialise
from samplekit.sources.warehouse import Warehouse

BANDS = ("low", "mid", "high")


@job
def income_band_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict low, mid and high income band probabilities for each held-out line.

    The bands are income terciles of the training split. A regressor first scores each line, which
    uses more label information than the band alone; a logistic regression then maps that score to
    class probabilities.
    """
    split = split_train_test(build_training_set(Warehouse(spark, data_dir)))
    prob_columns = [f"p_{band}" for band in BANDS]
    if not split.n_train:
        null_bands = (
            f"string(NULL) AS {name}" for name in ("actual_band", "predicted_band")
        )
        null_probs = (f"double(NULL) AS {column}" for column in prob_columns)
        return split.train.selectExpr("msisdn", *null_bands, *null_probs)

    band_index = bucket_index(
        "annual_income", cut_points(split.train, "annual_income", len(BANDS))
    )
    regressor = REGRESSOR_CONFIGS[DEFAULT_REGRESSOR_CONFIG].fit(split.train)

    def build_classifier_input(df: DataFrame) -> DataFrame:
        scored_df = regressor.predict(df).selectExpr(
            "msisdn", "weight", "prediction AS score", f"{band_index} AS label"
        )
        return with_feature_vector(scored_df, ["score"])

    classifier = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=1 / split.n_train, maxIter=30
    )
    actual_band = first_match(
        {band: f"label = {index}" for index, band in enumerate(BANDS)}
    )
    predicted_band = first_match(
        {band: f"p_{band} = greatest({', '.join(prob_columns)})" for band in BANDS}
    )
    # MLlib's probability vector omits classes above the highest label seen in training.
    prob_exprs = {
        column: f"coalesce(get(p, {index}), 0)"
        for index, column in enumerate(prob_columns)
    }
    return (
        classifier.fit(build_classifier_input(split.train))
        .transform(build_classifier_input(split.test))
        .withColumn("p", vector_to_array("probability"))
        .select("msisdn", "label", *named_columns(**prob_exprs))
        .select(
            "msisdn",
            *named_columns(actual_band=actual_band, predicted_band=predicted_band),
            *prob_columns,
        )
    )


@job
def calibrated_incomes(
    spark: SparkSession, data_dir: str, *, n_bins: int = 40
) -> DataFrame:
    """Calibrate the baseline's log scores to mean-unbiased amounts, preserving rank order.

    Simply exponentiating would underestimate the mean, because incomes are skewed. An isotonic
    regression is fitted to the mean incomes of ``n_bins`` quantile bins of the training split, then
    rescaled to its overall mean. Binning is needed because the fit's last step runs in one task.
    """
    labelled_df = materialise(build_training_set(Warehouse(spark, data_dir)))
    scored_df = labelled_df.selectExpr(
        "msisdn",
        "split_name",
        "annual_income",
        f"{fit_baseline(labelled_df).prediction} AS score",
    )
    train_df = scored_df.filter(IS_TRAIN)
    if train_df.isEmpty():
        return scored_df.selectExpr("*", "double(NULL) AS calibrated_income")

    bins = (
        train_df.selectExpr(
            "*",
            f"{bucket_index('score', cut_points(train_df, 'score', n_bins))} AS bin",
        )
        .groupBy("bin")
        .agg(
            *named_columns(
                score="avg(score)", label="avg(annual_income)", lines="count(*)"
            )
        )
    )
    calibrator = IsotonicRegression(featuresCol="score", weightCol="lines").fit(bins)
    scale = collect_aggregates(
        calibrator.transform(train_df), scale="avg(annual_income) / avg(prediction)"
    )["scale"]
    return calibrator.transform(scored_df).selectExpr(
        *scored_df.columns, f"prediction * {literal(scale)} AS calibrated_income"
    )
