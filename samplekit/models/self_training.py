"""Semi-supervised income modelling on labelled and unlabelled lines."""

from pyspark.sql import DataFrame, SparkSession

from samplekit.models.inputs import CURVED_INPUTS, IS_TEST, IS_TRAIN, LINEAR_INPUTS
from samplekit.models.ridge import fit_ridge, income_moments, rmse
from samplekit.operators.rows import collect_aggregates
from samplekit.plans.features import base_features, build_line_labels
from samplekit.runs import Run, job
from samplekit.sources.scratch import materialise
from samplekit.sources.warehouse import Warehouse


@job
def income_semi_supervised(
    spark: SparkSession,
    data_dir: str,
    *,
    unlabelled_weight: float = 0.1,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict every account's log income by self-training.

    A nonlinear model fits the labels best, but can extrapolate poorly to unlabelled regions of the
    feature space. A linear teacher therefore pseudo-labels the unlabelled lines, and the nonlinear
    student trains on both real labels and pseudo-labels. The pseudo-labels' total weight is
    ``unlabelled_weight`` times that of the real labels, so they dominate only where real labels are
    absent. The student's test RMSE is logged with and without them.
    """
    run = Run(spark, "income_semi_supervised", output_dir)
    warehouse = Warehouse(spark, data_dir)
    lines_df = materialise(
        base_features(warehouse).join(build_line_labels(warehouse), "msisdn", "left")
    )

    labelled_moments = student_moments = income_moments(
        lines_df.filter(IS_TRAIN), CURVED_INPUTS
    )
    if labelled_moments.n:
        teacher = fit_ridge(labelled_moments, LINEAR_INPUTS)
        unlabelled_df = lines_df.filter("split_name IS NULL")
        pseudo_moments = income_moments(
            unlabelled_df, CURVED_INPUTS, target=teacher.prediction
        )
        student_moments = labelled_moments.plus(
            pseudo_moments,
            unlabelled_weight * labelled_moments.n / max(pseudo_moments.n, 1),
        )
    student = fit_ridge(student_moments, CURVED_INPUTS)
    supervised_model = fit_ridge(labelled_moments, CURVED_INPUTS)

    metrics = collect_aggregates(
        lines_df.filter(IS_TEST),
        with_unlabelled=rmse(student.prediction),
        without_unlabelled=rmse(supervised_model.prediction),
    )
    run.record("test_rmse", **metrics)
    return lines_df.selectExpr(
        "msisdn",
        "coalesce(split_name, 'unlabelled') AS line_role",
        f"{student.prediction} AS prediction",
    )
