"""Reports on usage events: revenue, usage patterns, anomalies and feature drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from samplekit import defaults
from samplekit.functions.attributes import all_not_null
from samplekit.functions.dates import Period
from samplekit.functions.sql import (
    literal,
    named_columns,
    explode_records,
    unpivot_columns,
    total,
)
from samplekit.operators.joins import lookup_join
from samplekit.operators.ranks import MEDIAN, quantile_cuts, quantile, rank_values
from samplekit.operators.rows import most_frequent
from samplekit.operators.timeline import gap_statistics, partial_session_aggregates
from samplekit.plans.features import (
    EVENT_MONTH,
    USAGE_FEATURES,
    build_features_per_period,
    signal_expressions,
    read_deduplicated_events,
    read_monthly_totals,
)
from samplekit.runs import job
from samplekit.sources.warehouse import Warehouse

# The rank error of percentile_approx is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000

_HAS_LINE_AND_TIME = all_not_null(["msisdn", "event_ts"])


@job
def monthly_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per active line by month, plan and device, with the month-over-month ratio."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.monthly_path:
        monthly_totals = read_monthly_totals(warehouse)
    else:
        columns = ("msisdn", EVENT_MONTH, *signal_expressions(["spend"]))
        events = read_deduplicated_events(warehouse, _HAS_LINE_AND_TIME, *columns)
        monthly_totals = events.groupBy("msisdn", "month_start").agg(
            *named_columns(spend="sum(spend)")
        )
    window = "OVER (PARTITION BY plan_type, device_segment ORDER BY month_start)"
    has_previous_month = f"lag(month_start) {window} = add_months(month_start, -1)"
    ratio = f"if({has_previous_month}, try_divide(arpu, lag(arpu) {window}), NULL)"
    return (
        monthly_totals.join(warehouse.read("subscriber_accounts"), "msisdn")
        .groupBy("month_start", "plan_type", "device_segment")
        .agg(*named_columns(active_lines="count(*)", revenue=total("spend")))
        .selectExpr("*", "revenue / active_lines AS arpu")
        .selectExpr("*", f"{ratio} AS arpu_ratio")
    )


@job
def topup_patterns(
    spark: SparkSession, data_dir: str, *, quick_hours: int = 24
) -> DataFrame:
    """Summarise top-up amounts and frequency per line.

    Many small top-ups in quick succession suggest financial need.
    """
    events = Warehouse(spark, data_dir).read("usage_events")
    events = events.filter(
        f"event_type = 'topup' AND amount > 0 AND {_HAS_LINE_AND_TIME}"
    )
    # Both aggregations reuse this shuffle, so the events are scanned only once.
    topups = events.select("event_id", "msisdn", "event_ts", "amount").distinct()
    amount_aggs = {
        "n_topups": "sum(n_equal)",
        "total_amount": "sum(amount * n_equal)",
        "median_amount": quantile("amount", MEDIAN),
        "usual_amount": most_frequent("amount", "n_equal"),
    }
    # Top-ups have few denominations, so the window sort stays small even for automated lines.
    amount_counts = topups.groupBy("msisdn", "amount").agg(
        *named_columns(n_equal="count(*)")
    )
    ranked_amounts = amount_counts.selectExpr(
        "*",
        "sum(n_equal) OVER (PARTITION BY msisdn ORDER BY amount) - n_equal AS n_below",
        "sum(n_equal) OVER (PARTITION BY msisdn) AS n",
    )
    return (
        ranked_amounts.groupBy("msisdn")
        .agg(*named_columns(**amount_aggs))
        .join(gap_statistics(topups, "msisdn", "event_ts", quick_hours), "msisdn")
        .selectExpr(
            "msisdn",
            *amount_aggs,
            "last_time AS last_topup",
            "mean_gap_hours",
            "max_gap_hours",
            "n_short AS n_quick",
        )
    )


@job
def roaming_trips(
    spark: SparkSession, data_dir: str, *, max_gap_hours: int = 72
) -> DataFrame:
    """Sessionise each line's roaming events into trips, with a ``max_gap_hours`` inactivity timeout."""
    events = Warehouse(spark, data_dir).read("usage_events")
    events = events.filter(f"event_type = 'roaming' AND {_HAS_LINE_AND_TIME}")
    partial_sessions = partial_session_aggregates(
        events.select("event_id", "msisdn", "event_ts", "amount", "country").distinct(),
        "msisdn",
        "event_ts",
        max_gap_hours,
        measures={"n_events": "count(*)", "amount": total("amount")},
        detail=["country"],
    )
    merge_aggs = named_columns(
        started="min(started)",
        ended="max(ended)",
        n_events="sum(n_events)",
        amount="sum(amount)",
    )
    country_aggs = named_columns(
        n_countries="count(country)", main_country=most_frequent("country", "n_events")
    )
    return (
        partial_sessions.withColumnRenamed("session_no", "trip_no")
        .groupBy("msisdn", "trip_no", "country")
        .agg(*merge_aggs)
        .groupBy("msisdn", "trip_no")
        .agg(*merge_aggs, *country_aggs)
    )


@job
def heavy_usage_lines(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """List the ``top`` lines by usage record count; the highest-volume lines are automated.

    The counts are exact. Map-side aggregation means each task shuffles only one count per line.
    """
    events = (
        Warehouse(spark, data_dir).read("usage_events").filter("msisdn IS NOT NULL")
    )
    event_counts = events.groupBy("msisdn").agg(*named_columns(approx_rows="count(*)"))
    return (
        event_counts.orderBy(desc("approx_rows"), "msisdn")
        .limit(top)
        .selectExpr(
            "row_number() OVER (ORDER BY approx_rows DESC, msisdn) AS rank_no", "*"
        )
        .withColumn("total_rows", event_counts.selectExpr("sum(approx_rows)").scalar())
    )


@job
def approx_usage_quantiles(
    spark: SparkSession, data_dir: str, *, pcts: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per month and event type, for setting tiers and limits."""
    is_valid = all_not_null(["event_ts", "amount"])
    probabilities = ", ".join(literal(pct / 100) for pct in pcts)
    percentile_expr = (
        f"percentile_approx(amount, array({probabilities}), {_QUANTILE_ACCURACY})"
    )
    percentiles = explode_records(
        {"pct": literal(pct), "n": "n", "approx_amount": f"amounts[{index}]"}
        for index, pct in enumerate(pcts)
    )
    return (
        read_deduplicated_events(
            Warehouse(spark, data_dir), is_valid, EVENT_MONTH, "event_type", "amount"
        )
        .groupBy("month_start", "event_type")
        .agg(*named_columns(n="count(*)", amounts=percentile_expr))
        .select("month_start", "event_type", percentiles)
    )


@job
def feature_window_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    old: Period = defaults.LABEL_PERIOD,
    new: Period = defaults.SCORING_PERIOD,
) -> DataFrame:
    """Measure feature drift between the training period and the scoring period.

    Bins are the deciles of the ``old`` period. A feature's ``psi_part`` values sum to its population
    stability index (PSI). Both periods are computed in a single pass over the events.
    """
    old_values, new_values = (
        features.select("msisdn", unpivot_columns(USAGE_FEATURES, "feature"))
        for features in build_features_per_period(Warehouse(spark, data_dir), old, new)
    )
    bin_edges = (
        rank_values(old_values, "value", ["feature"])
        .groupBy("feature")
        .agg(
            *named_columns(
                edges=f"array_distinct({quantile_cuts('value', 10)})", n="max(n)"
            )
        )
    )
    values = old_values.selectExpr("*", "true AS is_old").union(
        new_values.selectExpr("*", "false")
    )
    values = lookup_join(
        values,
        bin_edges,
        ["feature"],
        spread_by="msisdn",
        max_table_rows=len(USAGE_FEATURES),
    )
    psi_part = (
        "if(least(n_old, n_new) > 0, (n_new - n_old) / n * ln(n_new / n_old), NULL)"
    )
    return (
        values.selectExpr("*", "size(filter(edges, edge -> edge < value)) AS bin")
        .groupBy("feature", "bin", "n")
        .agg(*named_columns(n_old="count_if(is_old)", n_new="count_if(NOT is_old)"))
        .selectExpr("* EXCEPT (n)", f"{psi_part} AS psi_part")
    )
