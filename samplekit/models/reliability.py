"""Income score reliability reports: decile lift, prediction intervals and score migration.

The reports use the production model in ``model_dir`` or, if no directory is given, the model that
``income_train_and_score`` fits.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions.dates import Period
from samplekit.functions.sql import literal, named_columns
from samplekit.models.inputs import IS_TEST, IS_TRAIN, LOG_INCOME
from samplekit.models.regressors import predicted
from samplekit.models.scoring import get_production_model
from samplekit.operators.ranks import (
    cut_points,
    bucket_index,
    rank_values,
    approx_cut_points,
    value_at_rank,
)
from samplekit.operators.rows import first_per_key, collect_aggregates
from samplekit.plans.features import build_features_per_period, build_training_set
from samplekit.runs import Run, job
from samplekit.sources.scratch import materialise, materialise_and_count
from samplekit.sources.warehouse import Warehouse

# The calibration set is half of the held-out people, selected by the last digit of their id.
IS_CALIBRATION = "endswith(nik, '0')"


@job
def income_decile_lift(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute lift and cumulative gains for top earners by score decile on the test set.

    Score decile boundaries and the top-quintile income threshold come from the training set.
    ``lift`` is a decile's top-earner rate divided by that of the whole test set, and
    ``captured_share`` is the share of all top earners in that decile or above.
    """
    labelled_df = materialise(build_training_set(Warehouse(spark, data_dir)))
    scored_df = predicted(
        get_production_model(labelled_df, model_dir), labelled_df, "score"
    )
    train_df = scored_df.filter(IS_TRAIN)
    decile_expr = f"1 + {bucket_index('score', cut_points(train_df, 'score', 10))}"
    is_top_earner = bucket_index(
        "annual_income", cut_points(train_df, "annual_income", 5)[-1:]
    )
    aggs = named_columns(
        n_lines="count(*)",
        mean_income="avg(annual_income)",
        n_top=f"sum({is_top_earner})",
    )
    overall_rate = "sum(n_top) OVER () / sum(n_lines) OVER ()"
    gain_cols = named_columns(
        lift=f"try_divide(n_top / n_lines, {overall_rate})",
        captured_share="try_divide(sum(n_top) OVER (ORDER BY decile DESC), sum(n_top) OVER ())",
    )
    test_df = scored_df.filter(f"{IS_TEST} AND score IS NOT NULL")
    return (
        test_df.groupBy(*named_columns(decile=decile_expr))
        .agg(*aggs)
        .select("*", *gain_cols)
    )


@job
def income_prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    coverage: float = 0.8,
    period: Period = defaults.SCORING_PERIOD,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each account's income prediction interval, with ``coverage`` among formal earners.

    Uses split conformal prediction (Lei et al., 2018). The width is calibrated on the residuals of
    half the held-out people, one per person; the bounds are null if there are too few. Empirical
    coverage on the other half is logged.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage is a share between 0 and 1")
    run = Run(spark, "income_prediction_intervals", output_dir)
    warehouse = Warehouse(spark, data_dir)
    label_period_df, scoring_df = build_features_per_period(
        warehouse, defaults.LABEL_PERIOD, period
    )
    labelled_df = materialise(build_training_set(warehouse, label_period_df))
    model = get_production_model(labelled_df, model_dir)
    errors_df = predicted(model, labelled_df.filter(IS_TEST)).selectExpr(
        "nik", "msisdn", f"abs({LOG_INCOME} - prediction) AS error"
    )
    person_errors_df = first_per_key(errors_df, ["nik"], ["msisdn"])

    error_bound = _compute_error_bound(
        person_errors_df.filter(IS_CALIBRATION), Fraction(str(coverage))
    )
    bound_expr = f"double({literal(error_bound)})"
    test_df = person_errors_df.filter(f"NOT {IS_CALIBRATION}")
    test_metrics = collect_aggregates(
        test_df, n="count(*)", covered=f"avg(int(error <= {bound_expr}))"
    )
    run.record(
        "calibrated", coverage=coverage, log_error_bound=error_bound, test=test_metrics
    )
    return predicted(model, scoring_df).selectExpr(
        "msisdn",
        "exp(prediction) AS predicted_income",
        f"exp(prediction - {bound_expr}) AS income_low",
        f"exp(prediction + {bound_expr}) AS income_high",
    )


def _compute_error_bound(calibration_df: DataFrame, coverage: Fraction) -> float | None:
    errors_df, n = materialise_and_count(calibration_df.select("error"))
    bound_expr = value_at_rank("error", str(ceil((n + 1) * coverage)))
    return collect_aggregates(rank_values(errors_df, "error"), bound=bound_expr)[
        "bound"
    ]


@job
def income_score_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.SCORING_PERIOD,
    model_dir: str | None = None,
) -> DataFrame:
    """Count account transitions between score deciles from the label year to ``period``.

    Both periods use the same model and the label year's decile boundaries, so any migration is due
    to changes in the features. ``share`` is the fraction of the old decile that ends up in the new
    one; the lower it is on the diagonal, the sooner scores must be refreshed.
    """
    warehouse = Warehouse(spark, data_dir)
    label_period_df, scoring_df = build_features_per_period(
        warehouse, defaults.LABEL_PERIOD, period
    )
    model = get_production_model(
        build_training_set(warehouse, label_period_df), model_dir
    )
    old_scores_df = predicted(model, label_period_df, "old").select("msisdn", "old")
    scores_df = old_scores_df.join(
        predicted(model, scoring_df, "new").select("msisdn", "new"), "msisdn"
    )
    boundaries = approx_cut_points(old_scores_df, "old", 10)
    decile_exprs = {
        f"{column}_decile": f"1 + {bucket_index(column, boundaries)}"
        for column in ("old", "new")
    }
    return (
        scores_df.filter("old IS NOT NULL")
        .groupBy(*named_columns(**decile_exprs))
        .agg(*named_columns(n_lines="count(*)"))
        .selectExpr(
            "*", "n_lines / sum(n_lines) OVER (PARTITION BY old_decile) AS share"
        )
    )
