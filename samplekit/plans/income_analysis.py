"""Exploratory analysis of income labels: distributions, coverage bias and correlations."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions.arithmetic import log_scale, ceil_share
from samplekit.functions.attributes import STRATUM_COLUMNS
from samplekit.functions.sql import (
    literal,
    named_columns,
    explode_records,
    unpivot_columns,
)
from samplekit.operators.joins import lookup_join
from samplekit.operators.ranks import MEDIAN, quantile, rank_values, value_at_rank
from samplekit.plans.features import (
    NUMERIC_FEATURES,
    build_line_labels,
    sampled_line_features,
    build_training_set,
)
from samplekit.plans.labels import get_incomes_for_year
from samplekit.runs import job
from samplekit.sources.scratch import materialise
from samplekit.sources.warehouse import Warehouse

_SEGMENT = ["dimension", "value"]


def _ranked_incomes(
    warehouse: Warehouse, dimensions: Sequence[str], tax_year: int
) -> DataFrame:
    """Rank the incomes of sampled people within each segment, deduplicated by person."""
    people = warehouse.sample().select("nik", unpivot_columns(dimensions)).distinct()
    incomes = people.join(get_incomes_for_year(warehouse, tax_year), "nik")
    return rank_values(incomes, "annual_income", _SEGMENT)


@job
def income_by_segment(
    spark: SparkSession, data_dir: str, *, tax_year: int = defaults.LABEL_YEAR
) -> DataFrame:
    """Compute mean income and exact percentiles per stratum value to identify income predictors."""
    percentiles = {
        f"p{pct}": quantile("annual_income", Fraction(pct, 100))
        for pct in (25, 50, 75, 90)
    }
    mean = "sum(double(annual_income) * n_equal) / sum(n_equal)"
    return (
        _ranked_incomes(Warehouse(spark, data_dir), STRATUM_COLUMNS, tax_year)
        .groupBy(*_SEGMENT)
        .agg(*named_columns(n_people="sum(n_equal)", mean_income=mean, **percentiles))
    )


@job
def bootstrap_income_interval(
    spark: SparkSession,
    data_dir: str,
    *,
    tax_year: int = defaults.LABEL_YEAR,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute a bootstrap confidence interval for the median income of each SES category.

    A wide interval means the category needs more labels.

    No resampling is required. The k-th order statistic of n draws with replacement is the value
    at rank ceil(n * U), where U follows Beta(k, n + 1 - k). The interval bounds are therefore the
    incomes at two ranks, derived here from that distribution's mean and variance.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    beta_mean = f"({ceil_share('n', MEDIAN)} / (n + 1))"
    margin = f"{literal(z)} * sqrt({beta_mean} * (1 - {beta_mean}) / (n + 2))"

    def income_at_quantile(fraction: str) -> str:
        return f"double({value_at_rank('annual_income', f'least(n, ceil(n * ({fraction})))')})"

    interval_aggs = named_columns(
        n="sum(n_equal)",
        median_income=quantile("annual_income", MEDIAN),
        ci_low=income_at_quantile(f"{beta_mean} - {margin}"),
        ci_high=income_at_quantile(f"{beta_mean} + {margin}"),
    )
    return (
        _ranked_incomes(Warehouse(spark, data_dir), ["ses_category"], tax_year)
        .filter("value IS NOT NULL")
        .withColumnRenamed("value", "ses_category")
        .groupBy("ses_category")
        .agg(*interval_aggs)
    )


@job
def label_coverage_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare log-scaled features between labelled and unlabelled lines in the sample.

    A large ``std_difference`` (standardised mean difference) indicates that the model's training
    population differs from the population it will score.
    """
    warehouse = Warehouse(spark, data_dir)
    lines = sampled_line_features(warehouse).join(
        build_line_labels(warehouse), "msisdn", "left"
    )
    feature_values = explode_records(
        {"feature": literal(name), "x": log_scale(name)} for name in NUMERIC_FEATURES
    )
    aggs = {}
    for group, condition in {
        "labelled": "nik IS NOT NULL",
        "unlabelled": "nik IS NULL",
    }.items():
        x = f"if({condition}, x, NULL)"
        aggs[f"n_{group}"] = f"count({x})"
        aggs[f"mean_{group}"] = f"avg({x})"
        aggs[f"variance_{group}"] = f"var_samp({x}) * int({_has_variance(x)})"
    stats = (
        lines.select("nik", feature_values)
        .groupBy("feature")
        .agg(*named_columns(**aggs))
    )

    pooled_stddev = "sqrt((variance_labelled + variance_unlabelled) / 2)"
    return _fill_missing_keys(
        stats, [{"feature": name} for name in NUMERIC_FEATURES]
    ).selectExpr(
        "feature",
        "coalesce(n_labelled, 0) AS n_labelled",
        "coalesce(n_unlabelled, 0) AS n_unlabelled",
        "mean_labelled",
        "mean_unlabelled",
        f"try_divide(mean_labelled - mean_unlabelled, {pooled_stddev}) AS std_difference",
    )


@job
def feature_income_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson (log scale) and Spearman correlations of income and numeric features."""
    variables = sorted(["annual_income", *NUMERIC_FEATURES])
    lines = build_training_set(Warehouse(spark, data_dir)).filter(
        "tenure_days IS NOT NULL"
    )
    values = materialise(lines).select("msisdn", unpivot_columns(variables, "variable"))
    ranks = rank_values(values, "value", ["variable"]).selectExpr(
        "variable", "value", "n_below + (n_equal + 1) / 2 AS mean_rank"
    )
    scales = {"log": log_scale("value"), "rank": "mean_rank"}
    pivot_aggs = {
        f"{scale}_{name}": f"max({sql}) FILTER (WHERE variable = {literal(name)})"
        for scale, sql in scales.items()
        for name in variables
    }
    ranked_lines = (
        lookup_join(values, ranks, ["variable", "value"], spread_by="msisdn")
        .groupBy("msisdn")
        .agg(*named_columns(**pivot_aggs))
    )

    pair_keys = [
        {"variable_a": a, "variable_b": b} for a, b in combinations(variables, 2)
    ]
    pair_values = explode_records(
        {
            "variable_a": literal(a),
            "variable_b": literal(b),
            **{f"{scale}_a": f"{scale}_{a}" for scale in scales},
            **{f"{scale}_b": f"{scale}_{b}" for scale in scales},
        }
        for a, b in combinations(variables, 2)
    )
    aggs = named_columns(
        n="count(*)",
        pearson=_correlation("log_a", "log_b"),
        spearman=_correlation("rank_a", "rank_b"),
    )
    correlations = (
        ranked_lines.select(pair_values).groupBy("variable_a", "variable_b").agg(*aggs)
    )
    return _fill_missing_keys(correlations, pair_keys).fillna({"n": 0})


def _has_variance(value: str) -> str:
    """Check for variation using min and max, as rounding can give a constant nonzero variance."""
    return f"min({value}) < max({value})"


def _correlation(a: str, b: str) -> str:
    coefficient = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
    return f"if({_has_variance(a)} AND {_has_variance(b)}, {coefficient}, NULL)"


def _fill_missing_keys(report: DataFrame, keys: Sequence[dict[str, str]]) -> DataFrame:
    """Return the report with a row for every key, using nulls for keys with no data."""
    key_rows = explode_records(
        {name: literal(value) for name, value in key.items()} for key in keys
    )
    return (
        report.sparkSession.range(0, 1, 1, 1)
        .select(key_rows)
        .join(report, list(keys[0]), "left")
    )
