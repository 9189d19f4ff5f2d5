"""Sample weights and weighted estimates that adjust an unbalanced sample to the sampling frame."""

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions.sql import named_columns
from samplekit.operators.joins import lookup_join
from samplekit.operators.raking import rake
from samplekit.plans.frame import frame, join_by_person
from samplekit.plans.labels import get_incomes_for_year, labelled_people, sampled_lines
from samplekit.runs import Run, job
from samplekit.sources.scratch import materialise
from samplekit.sources.warehouse import Warehouse

WEIGHTING_CELL = ("brand", "age_bin", "ses_category")
RAKING_MARGINS = ("brand", "age_bin", "neighborhood_tier_grouped", "ses_category")


@job
def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post-stratification weights for sampled lines by brand, age bin and SES category."""
    warehouse = Warehouse(spark, data_dir)
    lines = frame(warehouse).select("msisdn", *WEIGHTING_CELL)
    lines = materialise(lines.join(sampled_lines(warehouse), "msisdn", "left"))
    mean_weight = "(sum(cell_n) OVER () / sum(sampled_n) OVER ())"
    cell_weights = (
        lines.groupBy(*WEIGHTING_CELL)
        .agg(*named_columns(cell_n="count(*)", sampled_n="count(sampled)"))
        .filter("sampled_n > 0")
        .selectExpr("*", "cell_n / sampled_n AS weight")
        .selectExpr("*", f"weight / {mean_weight} AS relative_weight")
    )
    weighted = lookup_join(
        lines.filter("sampled"), cell_weights, WEIGHTING_CELL, spread_by="msisdn"
    )
    return weighted.select("msisdn", *cell_weights.columns)


@job
def raking_weights(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rake the labelled lines to the frame's marginal totals by brand, age, tier and SES category.

    Only people with formal income have a label, so the labelled lines are biased on these
    dimensions. Logs the number of iterations and whether raking converged.
    """
    run = Run(spark, "raking_weights", output_dir)
    warehouse = Warehouse(spark, data_dir)
    lines = frame(warehouse).select("msisdn", "nik", *RAKING_MARGINS)
    lines = materialise(join_by_person(lines, labelled_people(warehouse)).drop("nik"))
    result = rake(lines, RAKING_MARGINS, responded="labelled", key="msisdn")
    run.record(
        "raked",
        warn=not result.converged,
        passes=result.iterations,
        totals_met=result.converged,
    )
    return result.respondents.select("msisdn", *RAKING_MARGINS, "weight")


@job
def weighted_income_estimate(
    spark: SparkSession, data_dir: str, *, tax_year: int = defaults.LABEL_YEAR
) -> DataFrame:
    """Estimate mean income and its standard error per province, post-stratified by SES category.

    Strata with fewer than two labelled lines have no sample variance and are excluded.
    ``covered_n`` is the number of frame lines in the remaining strata.
    """
    warehouse = Warehouse(spark, data_dir)
    lines = frame(warehouse).select("msisdn", "nik", "province", "ses_category")
    lines = join_by_person(lines, get_incomes_for_year(warehouse, tax_year))
    stratum_aggs = named_columns(
        size="count(*)",
        n="count(annual_income)",
        mean="avg(annual_income)",
        variance="var_samp(annual_income)",
    )
    province_aggs = named_columns(
        covered_n="sum(size)",
        n_respondents="sum(n)",
        mean_income="sum(size * mean) / sum(size)",
        standard_error="sqrt(sum(variance / n * size * (size - n))) / sum(size)",
        unweighted_mean="sum(n * mean) / sum(n)",
    )
    stratum_stats = (
        lines.groupBy("province", "ses_category").agg(*stratum_aggs).filter("n >= 2")
    )
    return stratum_stats.groupBy("province").agg(*province_aggs)
