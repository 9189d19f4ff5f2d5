"""Data quality checks for stored sample waves and their underlying subscriber lines."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.errors import QualityGateError
from samplekit.functions.arithmetic import is_under_percent, cast_wide
from samplekit.functions.attributes import CATCH_ALL_PERSONA, TIERS, is_blank
from samplekit.functions.identifiers import is_valid_nik
from samplekit.functions.sql import (
    all_matches,
    first_match,
    is_in,
    literal,
    named_columns,
    explode_records,
    unpivot_columns,
)
from samplekit.operators.joins import lookup_join
from samplekit.operators.ranks import quantiles
from samplekit.operators.rows import collect_summary
from samplekit.plans.features import build_sample_features
from samplekit.plans.frame import ATTRIBUTES, identities, profiles
from samplekit.plans.universe import IS_INACTIVE, IS_RESTRICTED
from samplekit.runs import Run, job
from samplekit.sources.scratch import materialise
from samplekit.sources.warehouse import Warehouse

OUTLIER_METRICS = ("spend", "data_kb", "topup_count", "topup_amount", "tenure_days")


def wave_checks(
    sample: DataFrame, max_missing_pct: int = defaults.MAX_MISSING_PCT
) -> DataFrame:
    """Return one row per wave and check, with pass/fail flags for the check and the wave."""
    violation_counts = {
        "duplicate_ids": "count(*) - count(DISTINCT msisdn)",
        "invalid_nik": f"count_if(NOT {is_valid_nik('nik')})",
        "excluded_persona": f"count_if(user_persona = {literal(CATCH_ALL_PERSONA)})",
        "unknown_tier": f"count_if(NOT {is_in('neighborhood_tier', TIERS)})",
    }
    missing_counts = {
        f"missing_{name}": f"count_if({is_blank(name)})"
        for name in ("nik", *ATTRIBUTES)
    }
    pass_conditions = {
        **{check: f"{check} = 0" for check in violation_counts},
        **{
            check: is_under_percent(check, "n_rows", max_missing_pct)
            for check in missing_counts
        },
        # Always passes: the district is informational and not used for stratification or matching.
        "missing_kabupaten": "true",
    }
    checks = explode_records(
        {
            "check_name": literal(check),
            "n_rows": "n_rows",
            "n_bad": check,
            "passed": condition,
        }
        for check, condition in pass_conditions.items()
    )
    return (
        sample.groupBy("wave")
        .agg(*named_columns(n_rows="count(*)", **violation_counts, **missing_counts))
        .select("wave", checks)
        .selectExpr("*", "bool_and(passed) OVER (PARTITION BY wave) AS wave_passed")
    )


@job
def sample_qc_report(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_path: str | None = None,
    max_missing_pct: int = defaults.MAX_MISSING_PCT,
    stop_on_failure: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Check each wave for duplicate lines, invalid values and missing fields before hand-off.

    All results are logged and written to ``qc_report``. Failed waves have ``wave_passed`` false;
    with ``stop_on_failure`` they also raise ``QualityGateError`` so that a scheduler can block
    downstream tasks.
    """
    run = Run(spark, "sample_qc_report", output_dir)
    sample = Warehouse(spark, data_dir).sample(sample_path)
    report = run.publish("qc_report", wave_checks(sample, max_missing_pct))
    results = collect_summary(report)
    failed_waves = sorted(
        {result["wave"] for result in results if not result["passed"]}
    )
    run.record("quality", results=results)
    if failed_waves:
        run.record("failed_waves", warn=True, waves=failed_waves)
        if stop_on_failure:
            raise QualityGateError(f"waves {failed_waves} failed quality control")
    return report


@job
def duplicate_subscribers(
    spark: SparkSession, data_dir: str, *, sample_path: str | None = None
) -> DataFrame:
    """List the MSISDNs and national IDs sampled more than once, within or across waves."""
    sample = Warehouse(spark, data_dir).sample(sample_path)
    ids = explode_records(
        {"id_kind": literal(id_col), "id_value": id_col, "partner": linked_id_col}
        for id_col, linked_id_col in (("msisdn", "nik"), ("nik", "msisdn"))
    )
    summary_cols = named_columns(
        n_rows="sum(copies)",
        n_distinct_rows="count(*)",
        n_waves="count(DISTINCT wave)",
        first_wave="min(wave)",
        n_partners="count(DISTINCT partner)",
    )
    return (
        sample.groupBy(*sample.columns)
        .agg(*named_columns(copies="count(*)"))
        .select("wave", "copies", ids)
        .filter("id_value IS NOT NULL")
        .groupBy("id_kind", "id_value")
        .agg(*summary_cols)
        .filter("n_rows > 1")
        .selectExpr("*", "n_rows > n_waves AS within_wave")
    )


@job
def sample_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_path: str | None = None,
    fence_multiplier: float = 1.5,
) -> DataFrame:
    """Flag sampled lines whose usage or tenure lies outside Tukey's fences.

    The fences are ``fence_multiplier`` interquartile ranges beyond the sample's exact quartiles.
    """
    warehouse = Warehouse(spark, data_dir)
    features = materialise(
        build_sample_features(warehouse, warehouse.sample(sample_path))
    )
    metrics = features.select(
        "msisdn", unpivot_columns(OUTLIER_METRICS, "metric", "metric_value")
    )
    probabilities = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    quartiles = quantiles(metrics, "metric_value", probabilities, ["metric"])

    multiplier = Fraction(str(fence_multiplier))
    scaled_iqr = f"({cast_wide('q3')} - q1) * {multiplier.numerator} DIV {multiplier.denominator}"
    fences = quartiles.selectExpr(
        "*",
        f"try_subtract(q1, {scaled_iqr}) AS low_fence",
        f"try_add(q3, {scaled_iqr}) AS high_fence",
    )
    outlier_conditions = {
        "low": "metric_value < low_fence",
        "high": "metric_value > high_fence",
    }
    metrics_with_fences = lookup_join(
        metrics,
        fences,
        ["metric"],
        spread_by="msisdn",
        max_table_rows=len(OUTLIER_METRICS),
    )
    return metrics_with_fences.selectExpr(
        "msisdn",
        "metric",
        "metric_value",
        "q1",
        "q3",
        f"{first_match(outlier_conditions)} AS side",
    ).filter("side IS NOT NULL")


@job
def sample_eligibility_recheck(
    spark: SparkSession, data_dir: str, *, sample_path: str | None = None
) -> DataFrame:
    """List current eligibility issues for each sampled line: consent, status, age or ownership."""
    return eligibility_issues(Warehouse(spark, data_dir), sample_path)


def eligibility_issues(
    warehouse: Warehouse, sample_path: str | None = None
) -> DataFrame:
    """Return one row per wave, sampled line and eligibility ``issue`` found in the live sources."""
    sample = warehouse.sample(sample_path)
    warehouse = warehouse.live().focused_on(sample)
    registrations = identities(warehouse).selectExpr(
        "msisdn", "nik", "true AS registered"
    )
    submission_aggs = named_columns(
        submitted_on="min(submitted_on)", sent_as_minor="bool_or(sent_as_minor)"
    )
    submitted_lines = (
        sample.selectExpr("*", "age_bin = '<18' AS sent_as_minor")
        .groupBy("wave", "msisdn", "nik")
        .agg(*submission_aggs)
        .join(registrations, ["msisdn", "nik"], "left")
        .groupBy("wave", "msisdn")
        .agg(*submission_aggs, *named_columns(same_holder="count(registered) > 0"))
    )
    accounts = warehouse.read("subscriber_accounts").selectExpr(
        "*", "true AS has_account"
    )
    issue_conditions = {
        "no_account": "has_account IS NULL",
        "restricted": f"has_account AND {IS_RESTRICTED}",
        "inactive": f"has_account AND {IS_INACTIVE}",
        "minor": f"age < {defaults.ADULT_AGE} OR sent_as_minor",
        "no_valid_nik": "nik IS NULL",
        "nik_changed": "nik IS NOT NULL AND NOT same_holder",
    }
    return (
        submitted_lines.join(accounts, "msisdn", "left")
        .join(registrations, "msisdn", "left")
        .join(profiles(warehouse).select("msisdn", "age"), "msisdn", "left")
        .selectExpr(
            "wave",
            "msisdn",
            f"explode({all_matches(issue_conditions)}) AS issue",
            "submitted_on",
        )
    )
