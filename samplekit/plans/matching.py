"""Reconcile provider responses with submissions."""

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions.arithmetic import ceil_div, is_under_percent, cast_wide
from samplekit.functions.attributes import STRATUM_COLUMNS
from samplekit.functions.dates import utc_date
from samplekit.functions.sql import first_match, named_columns, unpivot_columns
from samplekit.operators.joins import lookup_join
from samplekit.operators.rows import first_per_key
from samplekit.plans.labels import labelled_people, matched_people
from samplekit.runs import job
from samplekit.sources.warehouse import Warehouse


def submissions(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return distinct submissions by ``nik`` and ``columns``, flagging people ever ``matched``."""
    submitted = (
        warehouse.sample().filter("nik IS NOT NULL").select("nik", *columns).distinct()
    )
    outcomes = lookup_join(
        submitted,
        matched_people(warehouse),
        ["nik"],
        "left",
        spread_by=", ".join(columns),
    )
    return outcomes.selectExpr("nik", *columns, "matched IS NOT NULL AS matched")


@job
def match_rate_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    low_match_pct: int = defaults.LOW_MATCH_PCT,
    history_path: str | None = None,
) -> DataFrame:
    """Compute the provider's match rate for submitted people, per wave and segment.

    Rows with a null ``wave`` aggregate all waves. ``low_match`` flags a need for more oversampling.
    """
    return (
        submissions(
            Warehouse(spark, data_dir, history_path=history_path),
            "wave",
            *STRATUM_COLUMNS,
        )
        .selectExpr(
            "* EXCEPT (wave)", "explode(array(wave, NULL)) AS wave", "'all' AS `all`"
        )
        .select("wave", unpivot_columns(["all", *STRATUM_COLUMNS]), "nik", "matched")
        .distinct()
        .groupBy("wave", "dimension", "value")
        .agg(*named_columns(n_submitted="count(*)", n_matched="count_if(matched)"))
        .selectExpr(
            "*",
            "n_matched / n_submitted AS match_rate",
            f"{is_under_percent('n_matched', 'n_submitted', low_match_pct)} AS low_match",
        )
    )


@job
def return_reconciliation(
    spark: SparkSession, data_dir: str, *, history_path: str | None = None
) -> DataFrame:
    """Report the outcome and turnaround time for every person with a submission or a response."""
    warehouse = Warehouse(spark, data_dir, history_path=history_path)
    submitted = (
        warehouse.sample()
        .filter("nik IS NOT NULL")
        .groupBy("nik")
        .agg(*named_columns(first_submitted="min(submitted_on)"))
    )
    response_aggs = named_columns(
        first_answered=utc_date("min(received_ts)"),
        n_answers="count(DISTINCT return_id)",
        matched="bool_or(match_status = 'matched')",
    )
    responses = warehouse.read("provider_returns").filter("nik IS NOT NULL")
    outcome_conditions = {
        "unsolicited": "first_submitted IS NULL",
        "unanswered": "n_answers IS NULL",
        "matched": "matched",
    }
    return submitted.join(
        responses.groupBy("nik").agg(*response_aggs), "nik", "full"
    ).selectExpr(
        "nik",
        "first_submitted",
        "first_answered",
        "datediff(first_answered, first_submitted) AS turnaround_days",
        "coalesce(n_answers, 0) AS n_answers",
        f"{first_match(outcome_conditions, otherwise='not_matched')} AS outcome",
    )


@job
def provider_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wave's cumulative response rate by days elapsed, to forecast turnaround.

    Each person counts towards the wave that first submitted them. ``answered_share`` stays below 1
    until everyone in the wave has at least one response.
    """
    warehouse = Warehouse(spark, data_dir)
    submitted = (
        warehouse.sample()
        .filter("nik IS NOT NULL")
        .select("nik", "submitted_on", "wave")
    )
    responses = warehouse.read("provider_returns").groupBy("nik")
    wave_window = "PARTITION BY wave"
    return (
        first_per_key(submitted, ["nik"], ["submitted_on", "wave"])
        .join(
            responses.agg(*named_columns(answered_on=utc_date("min(received_ts)"))),
            "nik",
            "left",
        )
        .groupBy(
            "wave", *named_columns(days_waited="datediff(answered_on, submitted_on)")
        )
        .agg(*named_columns(n_answered="count(*)"))
        .selectExpr(
            "*",
            f"sum(n_answered) OVER ({wave_window} ORDER BY days_waited NULLS LAST) AS n_answered_so_far",
            f"sum(n_answered) OVER ({wave_window}) AS n_submitted",
        )
        .filter("days_waited IS NOT NULL")
        .selectExpr("*", "n_answered_so_far / n_submitted AS answered_share")
    )


@job
def label_target_progress(
    spark: SparkSession, data_dir: str, *, target: int = defaults.BRAND_TARGET
) -> DataFrame:
    """Report each brand's shortfall against ``target`` labelled people and the submissions needed.

    ``n_to_submit`` assumes the current label yield holds; it is null if the brand has no labels yet.
    """
    warehouse = Warehouse(spark, data_dir)
    submitted = (
        warehouse.sample().filter("nik IS NOT NULL").select("brand", "nik").distinct()
    )
    to_submit = ceil_div(
        f"{cast_wide('n_lacking')} * n_submitted", "nullif(n_labelled, 0)"
    )
    return (
        submitted.join(labelled_people(warehouse), "nik", "left")
        .groupBy("brand")
        .agg(*named_columns(n_submitted="count(*)", n_labelled="count(labelled)"))
        .selectExpr("*", f"greatest({target} - n_labelled, 0) AS n_lacking")
        .selectExpr("*", f"{to_submit} AS n_to_submit")
    )
