"""Sampling eligibility rules and imputation of missing profile attributes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from samplekit import defaults
from samplekit.functions.dates import Period, is_in_day_range
from samplekit.functions.sql import first_match, literal, named_columns
from samplekit.operators.joins import lookup_join, null_safe_join
from samplekit.operators.ranks import MEDIAN, quantiles
from samplekit.operators.rows import category_counts, most_frequent
from samplekit.plans.features import aggregate_line_signals, read_monthly_totals
from samplekit.plans.frame import frame, join_frame_sources, identities, profiles
from samplekit.runs import Run, job
from samplekit.sources.scratch import materialise, materialise_and_aggregate
from samplekit.sources.warehouse import Warehouse

MIN_TENURE_DAYS = 180
RECENT_DAYS = timedelta(days=90)

# A null status or sharing flag makes the line ineligible.
IS_INACTIVE = "line_status IS DISTINCT FROM 'active'"
IS_RESTRICTED = "sharing_restricted IS NOT FALSE"


def build_eligibility_frame(
    warehouse: Warehouse,
    as_of: date = defaults.RECENT_USAGE.end,
    since: date = defaults.SNAPSHOT_START_DATE,
    until: date | None = None,
) -> DataFrame:
    """Build the sampling frame with each line's ``verdict`` at ``as_of``, bypassing the reuse cache."""
    warehouse = warehouse.live()
    sources = identities(warehouse, since, until), profiles(warehouse, since, until)
    return with_eligibility_verdict(
        join_frame_sources(*sources, also=["age"]), warehouse, as_of
    ).drop("age")


def get_candidate_lines(
    warehouse: Warehouse,
    only_eligible: bool,
    as_of: date,
    since: date = defaults.SNAPSHOT_START_DATE,
    until: date | None = None,
) -> DataFrame:
    """Return the sampling frame, optionally filtered to the lines eligible at ``as_of``."""
    if not only_eligible:
        return frame(warehouse, since, until)
    verdicts = build_eligibility_frame(warehouse, as_of, since, until)
    return verdicts.filter("verdict = 'eligible'").drop("verdict")


def with_eligibility_verdict(
    lines: DataFrame, warehouse: Warehouse, as_of: date = defaults.RECENT_USAGE.end
) -> DataFrame:
    """Add an eligibility ``verdict`` column, using a 90-day usage lookback from ``as_of``.

    ``lines`` must have one row per line and an ``age`` column.
    """
    start = as_of - RECENT_DAYS
    if warehouse.monthly_path and start.day == as_of.day == 1:
        usage = read_monthly_totals(warehouse).filter(
            Period(start, months=3).contains_day("month_start")
        )
    else:
        # This only checks that usage exists, so replayed events need no deduplication.
        usage = warehouse.read("usage_events").filter(
            is_in_day_range("event_ts", start, as_of)
        )
    accounts = warehouse.read("subscriber_accounts").selectExpr(
        "*", "true AS has_account"
    )
    verdict_expr = (
        f"if(has_account, {_eligibility_verdict(as_of, MIN_TENURE_DAYS)}, 'no_account')"
    )
    return (
        lines.join(accounts, "msisdn", "left")
        .join(
            usage.groupBy("msisdn").agg(*named_columns(n_events="count(*)")),
            "msisdn",
            "left",
        )
        .selectExpr(*lines.columns, f"{verdict_expr} AS verdict")
    )


def log_eligibility_counts(run: Run, verdicts: DataFrame, **log_fields: object) -> None:
    """Log the number of eligible lines and the number excluded for each reason."""
    counts = category_counts(verdicts, "verdict")
    run.record(
        "universe", size=counts.pop("eligible", 0), exclusions=counts, **log_fields
    )


def _tenure_days(as_of: date) -> str:
    return f"datediff({literal(as_of)}, activated_on)"


def _eligibility_verdict(as_of: date, min_tenure_days: int) -> str:
    exclusions = {
        "inactive": IS_INACTIVE,
        "restricted": IS_RESTRICTED,
        "short_tenure": f"activated_on IS NULL OR {_tenure_days(as_of)} < {min_tenure_days}",
        "no_usage": "n_events IS NULL",
        "no_age": "age IS NULL",
        "minor": f"age < {defaults.ADULT_AGE}",
    }
    return first_match(exclusions, otherwise="eligible")


@job
def eligible_universe(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.RECENT_USAGE,
    min_tenure_days: int = MIN_TENURE_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Label each account as eligible for sampling or with its first exclusion reason.

    An eligible line is active, has no sharing restriction, meets the minimum tenure, has usage in
    ``period`` and belongs to an adult. Writes the ``universe`` table and logs counts by verdict.
    """
    run = Run(spark, "eligible_universe", output_dir)
    warehouse = Warehouse(spark, data_dir)
    verdicts = (
        warehouse.read("subscriber_accounts")
        .join(aggregate_line_signals(warehouse, period, ["n_events"]), "msisdn", "left")
        .join(profiles(warehouse).select("msisdn", "age"), "msisdn", "left")
        .selectExpr(
            "msisdn",
            f"{_tenure_days(period.end)} AS tenure_days",
            "coalesce(n_events, 0) AS n_recent_events",
            f"{_eligibility_verdict(period.end, min_tenure_days)} AS verdict",
        )
    )
    published = run.publish("universe", verdicts, as_of=period.end)
    log_eligibility_counts(run, published)
    return published


@job
def imputed_profile(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Impute missing ages and socioeconomic (SES) categories, and flag each imputed value.

    Age uses the province median; SES category uses the mode within the province and tier group.
    Groups with no non-null values fall back to the global median or mode.
    """
    run = Run(spark, "imputed_profile", output_dir)
    area_columns = ["province", "neighborhood_tier_grouped"]
    base = materialise(
        profiles(Warehouse(spark, data_dir)).select(
            "msisdn", *area_columns, "age", "ses_category"
        )
    )
    imputed_count_exprs = {
        field: f"if(count({field}) > 0, sum(if({field} IS NULL, lines, 0)), 0)"
        for field in ("age", "ses_category")
    }
    counts, imputed_counts = materialise_and_aggregate(
        base.groupBy(*area_columns, "age", "ses_category").agg(
            *named_columns(lines="count(*)")
        ),
        **imputed_count_exprs,
    )
    run.record("imputed", **imputed_counts)

    def compute_median_age(keys: list[str]) -> DataFrame:
        return quantiles(counts, "age", {"usual_age": MEDIAN}, keys, weight="lines")

    def compute_ses_mode(keys: list[str]) -> DataFrame:
        ses_counts = counts.groupBy(*keys, "ses_category").agg(
            *named_columns(lines="sum(lines)")
        )
        return ses_counts.groupBy(*keys).agg(
            *named_columns(usual_class=most_frequent("ses_category", "lines"))
        )

    fill_values = null_safe_join(
        compute_ses_mode(area_columns),
        compute_median_age(["province"]),
        ["province"],
        "left",
    )
    fill_values = fill_values.withColumns(
        {
            "usual_age": coalesce("usual_age", compute_median_age([]).scalar()),
            "usual_class": coalesce("usual_class", compute_ses_mode([]).scalar()),
        }
    )
    return lookup_join(
        base, fill_values, area_columns, spread_by="msisdn", null_safe=True
    ).selectExpr(
        "msisdn",
        "coalesce(age, usual_age) AS age",
        "coalesce(ses_category, usual_class) AS ses_category",
        "age IS NULL AND usual_age IS NOT NULL AS age_imputed",
        "ses_category IS NULL AND usual_class IS NOT NULL AS ses_imputed",
    )
