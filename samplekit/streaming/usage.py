"""Streaming usage aggregations that count each event once, however late it is replayed."""

from pyspark.sql import DataFrame, SparkSession

from samplekit.functions.dates import MICROS_PER_HOUR, micros_between, utc_date
from samplekit.functions.sql import named_columns, total
from samplekit.plans.features import (
    MONTHLY_MEASURES,
    SIGNALS,
    signal_expressions,
    coalesce_to_zero,
    signal_aggregates,
)
from samplekit.runs import Run, job
from samplekit.sources.scratch import materialise
from samplekit.sources.warehouse import Warehouse
from samplekit.streaming.batches import StagedUpsert, is_batch_applied, upsert
from samplekit.streaming.replays import BatchSummary, process_new_events

_DAILY_SCHEMA = (
    "event_day date, event_type string, n_events bigint, amount bigint, volume_kb bigint,"
    " n_late bigint, late_amount bigint"
)
_MONTHLY_SCHEMA = (
    "msisdn string, month_start date, spend bigint, data_kb bigint, bundle_tier int,"
    " roaming_events bigint, topup_count bigint, topup_amount bigint, n_events bigint"
)

# Above this fraction of a batch, null-timestamp events are rescanned to avoid shuffling full rows.
_MAX_CARRIED_SHARE = 0.01


@job
def stream_daily_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    late_after_hours: int = 48,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``daily_usage`` with totals per day and event type, counting late events separately.

    Events with a null timestamp cannot be assigned to a day and are written to ``quarantine``.
    """
    run = Run(spark, "stream_daily_usage", output_dir)
    run.fix_design(late_after_hours=late_after_hours)
    totals = run.table("daily_usage", schema=_DAILY_SCHEMA)
    quarantine = run.table("quarantine")
    is_late = f"{micros_between('event_ts', 'received_ts')} > {late_after_hours * MICROS_PER_HOUR}"
    aggregates = {
        "n_events": f"count_if(NOT {is_late})",
        "amount": total("amount", f"NOT {is_late}"),
        "volume_kb": total("volume_kb", f"NOT {is_late}"),
        "n_late": f"count_if({is_late})",
        "late_amount": total("amount", is_late),
    }

    def merge_totals(df: DataFrame) -> DataFrame:
        sum_columns = named_columns(**{name: f"sum({name})" for name in aggregates})
        return df.groupBy("event_day", "event_type").agg(*sum_columns)

    def aggregate_by_day(events_df: DataFrame, *group_columns: str) -> DataFrame:
        return events_df.groupBy(
            *named_columns(event_day=utc_date("event_ts")), *group_columns
        ).agg(*named_columns(**aggregates))

    def process_batch(
        events_df: DataFrame, summary: BatchSummary, batch_id: int
    ) -> None:
        if 0 < summary.n_timeless <= _MAX_CARRIED_SHARE * summary.n_ids:
            # Each null-timestamp event forms its own group, so one aggregation feeds both tables.
            aggregated_df = materialise(
                aggregate_by_day(events_df, "event_type", "original")
            )
            updates_df = aggregated_df.filter("event_day IS NOT NULL").drop("original")
            null_ts_df = aggregated_df.filter("event_day IS NULL")
        else:
            updates_df = aggregate_by_day(
                events_df.filter("event_ts IS NOT NULL"), "event_type"
            )
            null_ts_df = events_df.filter("event_ts IS NULL")
        upsert(totals, updates_df, batch_id, merge_totals)
        if None in summary.months and not is_batch_applied(quarantine, batch_id):
            quarantine.append(
                null_ts_df.select("original.*"), notes={"batch_id": batch_id}
            )

    stream_df = Warehouse(spark, data_dir).stream("usage_events", files_per_batch)
    required_columns = (
        "event_id",
        "event_ts",
        "received_ts",
        "event_type",
        "amount",
        "volume_kb",
    )
    original_row_expr = "if(event_ts IS NULL, struct(*), NULL) AS original"
    process_new_events(
        run, stream_df.selectExpr(*required_columns, original_row_expr), process_batch
    )
    return totals.read()


@job
def stream_monthly_features(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``monthly_features`` with income signals per account and month.

    Features for any range of months can be rolled up from this table without rereading events.
    Late events count towards their event month, and only the affected partitions are rewritten.
    """
    run = Run(spark, "stream_monthly_features", output_dir)
    warehouse = Warehouse(spark, data_dir)
    accounts_df = warehouse.read("subscriber_accounts")
    table = StagedUpsert(
        run,
        "monthly_features",
        _MONTHLY_SCHEMA,
        _aggregate_monthly_totals,
        "month_start",
    )

    def process_batch(
        events_df: DataFrame, summary: BatchSummary, batch_id: int
    ) -> None:
        updates_df = _aggregate_monthly_totals(events_df).join(
            accounts_df, "msisdn", "left_semi"
        )
        table.add(updates_df, batch_id, summary.months, is_merged=True)

    stream_df = warehouse.stream("usage_events", files_per_batch).filter(
        "event_ts IS NOT NULL"
    )
    signals = stream_df.selectExpr(
        "event_id", "msisdn", "event_ts", *signal_expressions(MONTHLY_MEASURES)
    )
    process_new_events(run, signals, process_batch)
    return table.finish().selectExpr(
        "msisdn", "month_start", *coalesce_to_zero(*SIGNALS)
    )


def _aggregate_monthly_totals(signals: DataFrame) -> DataFrame:
    return signals.groupBy("msisdn", "month_start").agg(
        *named_columns(**signal_aggregates(MONTHLY_MEASURES))
    )
