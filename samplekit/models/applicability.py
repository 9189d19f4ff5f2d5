"""Applicability checks that flag unreliable income predictions.

Tax labels cover formal earners only. A prediction for anyone unlike them is an extrapolation, and
held-out error cannot reveal that, because the held-out people are formal earners too.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions.arithmetic import is_under_percent
from samplekit.functions.dates import Period
from samplekit.functions.sql import all_matches, named_columns
from samplekit.models.inputs import (
    IS_TEST,
    IS_TRAIN,
    LINEAR_INPUTS,
    LOG_INCOME,
    LOG_INPUTS,
)
from samplekit.models.regressors import predicted
from samplekit.models.ridge import income_moments
from samplekit.models.scoring import get_production_model
from samplekit.operators.joins import lookup_join
from samplekit.operators.moments import Moments, weighted_sum
from samplekit.plans.features import (
    USAGE_FEATURES,
    build_features_per_period,
    build_training_set,
)
from samplekit.plans.frame import profiles
from samplekit.plans.labels import sampled_lines
from samplekit.runs import Run, job
from samplekit.sources.scratch import materialise
from samplekit.sources.warehouse import Warehouse

SEGMENT_COLUMNS = ("age_bin", "ses_category")

# The 99.9th percentile of chi-square with seven degrees of freedom, one per numeric feature.
_MAX_SQUARED_DISTANCE = 24.32
# Keeps the covariance matrix invertible when a feature is constant among the labelled lines.
_MIN_VARIANCE = 1e-6


@job
def model_applicability_report(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.SCORING_PERIOD,
    model_dir: str | None = None,
    version: int | None = None,
    min_labelled_people: int = 30,
    min_label_pct: int = 30,
    max_log_bias: float = 0.3,
    output_dir: str | None = None,
) -> DataFrame:
    """Report whether each account's predicted income can be trusted, with reasons if not.

    ``line_doubts`` lists line-level flags: the line belongs to a minor, has no usage in ``period``,
    or is an outlier relative to the labelled lines (by Mahalanobis distance). ``segment_doubts``
    lists flags for its age bin and socioeconomic category: few labelled people, a low label rate
    among submitted lines (which suggests informal earners), or a significant held-out bias above
    ``max_log_bias``. Bias is measured for the live model in ``model_dir``, falling back to the one
    ``income_train_and_score`` fits. Per-segment metrics are published as ``segments``.
    """
    run = Run(spark, "model_applicability_report", output_dir)
    warehouse = Warehouse(spark, data_dir)
    label_features, scoring_features = build_features_per_period(
        warehouse, defaults.LABEL_PERIOD, period
    )
    labelled_df = materialise(build_training_set(warehouse, label_features))
    train_moments = income_moments(labelled_df.filter(IS_TRAIN), LINEAR_INPUTS)
    errors = predicted(
        get_production_model(labelled_df, model_dir, version), labelled_df
    ).selectExpr(
        "msisdn", "nik", f"if({IS_TEST}, prediction - {LOG_INCOME}, NULL) AS error"
    )

    line_rules = {
        "minor": f"age < {defaults.ADULT_AGE}",
        "no_usage": " AND ".join(f"{feature} = 0" for feature in USAGE_FEATURES),
        "unlike_labelled_lines": _is_outlier(train_moments),
    }
    lines = materialise(
        scoring_features.join(profiles(warehouse), "msisdn", "left")
        .join(sampled_lines(warehouse), "msisdn", "left")
        .selectExpr(
            "msisdn",
            *SEGMENT_COLUMNS,
            "sampled",
            f"{_format_reasons(line_rules)} AS line_doubts",
        )
        .join(errors, "msisdn", "left")
    )

    n_tested_expr = "count(DISTINCT nik) FILTER (WHERE error IS NOT NULL)"
    aggregations = named_columns(
        n_lines="count(*)",
        n_sampled="count(sampled)",
        n_labelled="count(nik)",
        n_labelled_people="count(DISTINCT nik)",
        n_tested_people=n_tested_expr,
        log_bias="avg(error)",
        bias_error=f"try_divide(stddev_samp(error), sqrt({n_tested_expr}))",
    )
    segment_rules = {
        "few_labels": f"n_labelled_people < {min_labelled_people}",
        "low_label_rate": is_under_percent("n_labelled", "n_sampled", min_label_pct),
        "biased_predictions": f"abs(log_bias) > {max_log_bias} AND abs(log_bias) > 2 * bias_error",
    }
    segments = lines.groupBy(*SEGMENT_COLUMNS).agg(*aggregations)
    segments = run.publish(
        "segments",
        segments.selectExpr("*", f"{_format_reasons(segment_rules)} AS segment_doubts"),
    )
    return lookup_join(
        lines, segments, SEGMENT_COLUMNS, spread_by="msisdn", null_safe=True
    ).selectExpr(
        "msisdn",
        *SEGMENT_COLUMNS,
        "try_divide(n_labelled, n_sampled) AS segment_label_rate",
        "segment_doubts",
        "line_doubts",
        "segment_doubts IS NULL AND line_doubts IS NULL AS trusted",
    )


def _format_reasons(rules: dict[str, str]) -> str:
    return f"nullif(array_join({all_matches(rules)}, ','), '')"


def _is_outlier(moments: Moments) -> str:
    if not moments.n:
        return "true"
    names = list(LOG_INPUTS)
    exprs = list(LOG_INPUTS.values())
    covariances = moments.covariances(names) + _MIN_VARIANCE * np.eye(len(names))
    whitening = np.linalg.inv(np.linalg.cholesky(covariances))
    components = (
        weighted_sum(exprs, weights, -weights @ moments.means(names))
        for weights in whitening
    )
    return (
        " + ".join(f"pow({component}, 2)" for component in components)
        + f" > {_MAX_SQUARED_DISTANCE}"
    )
