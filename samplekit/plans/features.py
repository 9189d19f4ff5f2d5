"""Behavioural income features, per line and per labelled person.

Usage events are by far the largest table. Before any join, they are filtered by time at the scan,
pruned to the columns the requested signals need, deduplicated, and aggregated per line. For a large
subscriber base, ``monthly_usage`` does this once and all other jobs read its aggregates.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.errors import SourceError
from samplekit.functions.dates import Period, is_in_year_range, utc_month
from samplekit.functions.sql import literal, named_columns
from samplekit.operators.copies import deduplicate_by_id
from samplekit.operators.rows import first_per_key
from samplekit.plans.frame import identities, join_by_person
from samplekit.plans.labels import (
    LABEL_KEY,
    get_incomes_for_year,
    labels,
    sampled_lines,
)
from samplekit.runs import Run, job
from samplekit.sources.reuse import reusable
from samplekit.sources.scratch import materialise, materialise_and_aggregate
from samplekit.sources.tables import StoredTable
from samplekit.sources.warehouse import Warehouse


class Signal(NamedTuple):
    """A signal's per-event SQL expression and the aggregate function applied to it."""

    contribution: str
    combine: str = "sum"


SIGNALS = {
    # A top-up buys credit; it becomes revenue only when the credit is spent.
    "spend": Signal("if(event_type = 'topup', 0, amount)"),
    "data_kb": Signal("volume_kb"),
    "bundle_tier": Signal(
        "if(event_type = 'bundle', bundle_tier, NULL)", combine="max"
    ),
    "roaming_events": Signal("if(event_type = 'roaming', 1, 0)"),
    "topup_count": Signal("if(event_type = 'topup', 1, 0)"),
    "topup_amount": Signal("if(event_type = 'topup', amount, 0)"),
}
ALL_SIGNALS = tuple(SIGNALS)

_MEASURES = SIGNALS | {"n_events": Signal("1")}
MONTHLY_MEASURES = tuple(_MEASURES)

USAGE_FEATURES = (
    "arpu",
    "data_kb",
    "bundle_tier",
    "roaming_events",
    "topup_count",
    "topup_amount",
)
NUMERIC_FEATURES = (*USAGE_FEATURES, "tenure_days")
FEATURES = (*NUMERIC_FEATURES, "device_segment")

# An id's last digit is effectively random, and keeps all of a person's lines in the same split.
IS_HELD_OUT = "(endswith(nik, '0') OR endswith(nik, '5'))"

EVENT_MONTH = f"{utc_month('event_ts')} AS month_start"

_ACCOUNT_COLUMNS = ("msisdn", "activated_on", "device_segment")


def read_deduplicated_events(
    warehouse: Warehouse, predicate: str, *columns: str
) -> DataFrame:
    """Select columns or expressions from the events matching ``predicate``, without duplicates."""
    events = (
        warehouse.read("usage_events")
        .filter(predicate)
        .selectExpr("event_id", *columns)
    )
    if warehouse.focus is not None:
        # Shuffling a few lines' events is cheaper than a second full scan to find duplicates.
        return events.distinct()
    return deduplicate_by_id(events, "event_id")


def signal_expressions(names: Sequence[str] = ALL_SIGNALS) -> list[str]:
    """Return the aliased per-event SQL expression for each signal."""
    return [f"{_MEASURES[name].contribution} AS {name}" for name in names]


def signal_aggregates(names: Sequence[str] = ALL_SIGNALS) -> dict[str, str]:
    """Return each signal's SQL aggregate over events or subtotals; it yields null on no values."""
    return {name: f"{_MEASURES[name].combine}({name})" for name in names}


def read_monthly_totals(
    warehouse: Warehouse, *, accounts_suffice: bool = True
) -> DataFrame:
    """Read the totals per line and month. Streaming totals cover only lines with an account."""
    table = StoredTable(warehouse.spark, warehouse.monthly_path)
    totals = warehouse.in_focus(table.read())
    if not (accounts_suffice or table.notes.get("all_lines")):
        raise SourceError(
            f"{warehouse.monthly_path} lacks the lines without an account"
        )
    return totals


def read_usage(
    warehouse: Warehouse,
    periods: Sequence[Period],
    names: Sequence[str] = ALL_SIGNALS,
    *,
    accounts_suffice: bool = True,
) -> DataFrame:
    """Read signal values to aggregate by ``msisdn``: monthly totals if configured, else events.

    With multiple periods, the flags ``period_0``, ``period_1`` etc. mark the periods a row is in.
    """
    if warehouse.monthly_path:
        predicates = [period.contains_day("month_start") for period in periods]
    else:
        predicates = [period.contains("event_ts") for period in periods]
    flags = [
        f"{predicate} AS period_{i}"
        for i, predicate in enumerate(predicates)
        if len(predicates) > 1
    ]
    in_any_period = " OR ".join(predicates)
    if not warehouse.monthly_path:
        return read_deduplicated_events(
            warehouse, in_any_period, "msisdn", *flags, *signal_expressions(names)
        )
    monthly_totals = read_monthly_totals(warehouse, accounts_suffice=accounts_suffice)
    return monthly_totals.filter(in_any_period).selectExpr("msisdn", *flags, *names)


def aggregate_line_signals(
    warehouse: Warehouse,
    period: Period,
    names: Sequence[str] = ALL_SIGNALS,
    *,
    accounts_suffice: bool = True,
) -> DataFrame:
    """Aggregate the named signals for each line with usage in the period."""
    usage = read_usage(warehouse, [period], names, accounts_suffice=accounts_suffice)
    return usage.groupBy("msisdn").agg(*named_columns(**signal_aggregates(names)))


def coalesce_to_zero(*columns: str) -> list[str]:
    """Return SQL expressions that replace null with 0 in the given columns."""
    return [f"coalesce({column}, 0) AS {column}" for column in columns]


def build_line_features(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute each account's :data:`FEATURES` and exact ``spend`` over a period."""
    accounts = warehouse.read("subscriber_accounts")
    usage = aggregate_line_signals(warehouse, period)
    return _select_features(accounts.join(usage, "msisdn", "left"), period)


@reusable
def base_features(
    warehouse: Warehouse, period: Period = defaults.LABEL_PERIOD
) -> DataFrame:
    """Return the features of every account."""
    return build_line_features(warehouse, period).drop("spend")


def build_features_per_period(
    warehouse: Warehouse, *periods: Period
) -> list[DataFrame]:
    """Compute every account's features per period, materialised from one pass over the events."""
    account_signals = materialise(signals_per_period(warehouse, *periods))
    return [
        _select_features(
            account_signals.select(*_ACCOUNT_COLUMNS, f"period_{i}.*"), period
        )
        for i, period in enumerate(periods)
    ]


@reusable
def signals_per_period(warehouse: Warehouse, *periods: Period) -> DataFrame:
    """Return every account's signals for two or more periods, as structs ``period_0`` etc."""

    def build_totals_struct(flag: str) -> str:
        totals = (
            f"{sql} FILTER (WHERE {flag}) AS {name}"
            for name, sql in signal_aggregates().items()
        )
        return f"struct({', '.join(totals)})"

    usage = (
        read_usage(warehouse, periods)
        .groupBy("msisdn")
        .agg(
            *named_columns(
                **{
                    f"period_{i}": build_totals_struct(f"period_{i}")
                    for i in range(len(periods))
                }
            )
        )
    )
    accounts = warehouse.read("subscriber_accounts").select(*_ACCOUNT_COLUMNS)
    return accounts.join(usage, "msisdn", "left")


def _select_features(account_signals: DataFrame, period: Period) -> DataFrame:
    tenure = f"datediff({literal(period.end)}, activated_on)"
    return account_signals.selectExpr(
        "msisdn",
        f"coalesce(spend, 0) / {period.months} AS arpu",
        *coalesce_to_zero(*SIGNALS),
        f"if({tenure} < 0, 0, {tenure}) AS tenure_days",
        "device_segment",
    )


@reusable
def sampled_line_features(warehouse: Warehouse) -> DataFrame:
    """Return the label-year features and ``spend`` of every account ever sampled."""
    return build_sample_features(warehouse, warehouse.sample())


def build_sample_features(warehouse: Warehouse, sample: DataFrame) -> DataFrame:
    """Compute the label-year features and ``spend`` of the accounts in ``sample``."""
    features = build_line_features(warehouse.focused_on(sample), defaults.LABEL_PERIOD)
    return features.join(sample.select("msisdn").distinct(), "msisdn", "left_semi")


def build_line_labels(
    warehouse: Warehouse, known_labels: DataFrame | None = None
) -> DataFrame:
    """Return ``nik``, ``annual_income`` and ``split_name`` for each sampled line with a label."""
    sampled_ids = warehouse.sample().select("msisdn", "nik").distinct()
    labelled = join_by_person(
        sampled_ids, get_incomes_for_year(warehouse, known=known_labels), "inner"
    )
    return first_per_key(labelled, ["msisdn"], ["nik"]).selectExpr(
        "*", f"if({IS_HELD_OUT}, 'test', 'train') AS split_name"
    )


def build_training_set(
    warehouse: Warehouse,
    features: DataFrame | None = None,
    known_labels: DataFrame | None = None,
) -> DataFrame:
    """Inner-join sampled lines to ``known_labels`` and ``features``; each is read if omitted."""
    if features is None:
        features = sampled_line_features(warehouse)
    return _select_training_columns(
        build_line_labels(warehouse, known_labels).join(features, "msisdn")
    )


def _select_training_columns(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("msisdn", "nik", *FEATURES, "annual_income", "split_name")


@job
def monthly_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate events once and write the totals per line and month to ``monthly_usage``.

    Given that table as ``monthly_path``, the feature, revenue, eligibility, drift and model jobs
    skip the event scan. With a ``period``, only its months are read and overwritten.
    """
    run = Run(spark, "monthly_usage", output_dir)
    time_filter = period.contains("event_ts") if period else "event_ts IS NOT NULL"
    columns = ("msisdn", EVENT_MONTH, *signal_expressions(MONTHLY_MEASURES))
    totals = (
        read_deduplicated_events(
            Warehouse(spark, data_dir),
            f"msisdn IS NOT NULL AND {time_filter}",
            *columns,
        )
        .groupBy("msisdn", "month_start")
        .agg(*named_columns(**signal_aggregates(MONTHLY_MEASURES)))
    )
    table = run.table("monthly_usage", partition_by="month_start")
    months = period.starts if period else ()
    table.replace_partitions(totals, values=months, notes={"all_lines": True})
    run.record("totalled", period=period)
    return table.read().selectExpr(
        "msisdn", "month_start", *coalesce_to_zero(*MONTHLY_MEASURES)
    )


@job
def subscriber_features(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = defaults.LABEL_PERIOD,
    monthly_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute every account's income features over ``period`` and overwrite that period's table.

    The features are monthly revenue, data volume, top bundle, roaming, top-ups, tenure and device.
    No events are read if ``monthly_path`` points to the batch or streaming ``monthly_usage`` table.
    """
    run = Run(spark, "subscriber_features", output_dir)
    features = base_features(
        Warehouse(spark, data_dir, monthly_path=monthly_path), period
    )
    return run.publish(
        f"features_{period.start:%Y%m}_{period.months}m", features, period=period
    )


@job
def training_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``training`` with the sampled lines' features and income for the same year.

    About a fifth of the people are held out for testing. Logs how many sampled lines were dropped
    because of a missing label or missing features.
    """
    run = Run(spark, "training_table", output_dir)
    warehouse = Warehouse(spark, data_dir)
    is_complete = "annual_income IS NOT NULL AND arpu IS NOT NULL"
    lines, coverage = materialise_and_aggregate(
        sampled_lines(warehouse)
        .join(build_line_labels(warehouse), "msisdn", "left")
        .join(sampled_line_features(warehouse), "msisdn", "left"),
        sampled="count(*)",
        without_label="count_if(annual_income IS NULL)",
        without_features="count_if(arpu IS NULL)",
        complete=f"count_if({is_complete})",
    )
    run.record("coverage", **coverage)
    return run.publish("training", _select_training_columns(lines.filter(is_complete)))


@job
def label_aligned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each labelled person's usage across all their lines within the label's tax year.

    ``active_months`` counts the months of that year with any observed usage.
    """
    warehouse = Warehouse(spark, data_dir)
    signals = ("spend", "topup_amount", "data_kb")
    year_labels, year_range = materialise_and_aggregate(
        labels(warehouse).select(*LABEL_KEY, "annual_income"),
        first="min(tax_year)",
        last="max(tax_year)",
    )
    lines = identities(warehouse).select("msisdn", "nik")
    labelled_lines = materialise(
        join_by_person(lines, year_labels.select("nik").distinct(), "left_semi")
    )

    warehouse = warehouse.focused_on(labelled_lines)
    if warehouse.monthly_path:
        usage = read_monthly_totals(warehouse, accounts_suffice=False)
    else:
        columns = ("msisdn", EVENT_MONTH, *signal_expressions(signals))
        usage = read_deduplicated_events(
            warehouse, is_in_year_range("event_ts", **year_range), *columns
        )
    # Encode active months as a bitmask, one bit per month, so bit_or can merge them across lines.
    annual_usage = (
        usage.groupBy("msisdn", *named_columns(tax_year="year(month_start)"))
        .agg(
            *named_columns(
                months="bit_or(1 << month(month_start))", **signal_aggregates(signals)
            )
        )
        .join(labelled_lines, "msisdn")
        .groupBy(*LABEL_KEY)
        .agg(
            *named_columns(
                active_months="bigint(bit_count(bit_or(months)))",
                **signal_aggregates(signals),
            )
        )
    )
    line_counts = labelled_lines.groupBy("nik").agg(*named_columns(n_lines="count(*)"))
    return (
        year_labels.join(line_counts, "nik", "left")
        .join(annual_usage, list(LABEL_KEY), "left")
        .selectExpr(
            *LABEL_KEY,
            "annual_income",
            *coalesce_to_zero("n_lines", "active_months", *signals),
        )
        .selectExpr("*", "try_divide(spend, active_months) AS spend_per_month")
    )
