"""Deduplication of usage events across batches, however late a replay arrives.

Processed IDs are stored in a ledger of bitmasks, one per block of 64 consecutive IDs, partitioned
by event month. A replay has the same month as the original event, so each batch is checked only
against the months it contains. IDs are sequential, so this costs only a few bits per event.
Replays are detected by joining bitmasks, which avoids shuffling the events themselves.

Each batch appends only its own bitmasks. A month is compacted at the end of a run, and only once it
has accumulated many fragments, so the cost of maintaining the ledger scales with batch size.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from samplekit.functions.dates import utc_month
from samplekit.functions.sql import is_in, literal, named_columns, total
from samplekit.operators.copies import deduplicate_by_id, id_block, id_masks, is_in_mask
from samplekit.operators.joins import lookup_join
from samplekit.runs import Run
from samplekit.sources.scratch import materialise_and_aggregate
from samplekit.sources.tables import StoredTable
from samplekit.streaming.batches import process_available_batches, is_batch_applied

_LEDGER_SCHEMA = "block bigint, seen bigint, month_start date"

MAX_PIECES_PER_MONTH = 16


class BatchSummary(NamedTuple):
    """A batch's ``month_start`` values, event ID count and count of IDs with a null timestamp."""

    months: Sequence[date | None]
    n_ids: int
    n_timeless: int


def process_new_events(
    run: Run,
    events_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchSummary, int], None],
) -> None:
    """Call ``process_batch`` with each batch's new events, :class:`BatchSummary` and batch ID.

    Event IDs are recorded last, so a restart before that commit treats the same events as new.
    """
    ledger = run.table("seen_events", partition_by="month_start", schema=_LEDGER_SCHEMA)

    def deduplicate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        batch_masks_df, stats = materialise_and_aggregate(
            id_masks(batch_df, "event_id", ["month_start"]),
            months="collect_set(array(month_start))",
            first="min(block)",
            last="max(block)",
            n_ids=total("bit_count(seen)"),
            n_timeless=total("bit_count(seen)", "month_start IS NULL"),
        )
        months = [month for (month,) in stats["months"]]
        new_events_df = deduplicate_by_id(batch_df, "event_id", batch_masks_df)
        if ledger.exists:
            in_block_range = (
                f"block BETWEEN {literal(stats['first'])} AND {literal(stats['last'])}"
            )
            seen_masks_df = ledger.read().filter(
                f"{is_in('month_start', months)} AND {in_block_range}"
            )
            new_events_df = _filter_unseen_events(
                new_events_df, batch_masks_df, seen_masks_df
            )
        process_batch(
            new_events_df,
            BatchSummary(months, stats["n_ids"], stats["n_timeless"]),
            batch_id,
        )
        ledger.append(batch_masks_df.drop("repeated"), notes={"batch_id": batch_id})

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(ledger, batch_id):
            try:
                deduplicate_and_process(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()

    process_available_batches(
        run,
        events_df.selectExpr("*", f"{utc_month('event_ts')} AS month_start"),
        process_batch_once,
    )
    _compact(ledger)


def _compact(ledger: StoredTable) -> None:
    fragment_counts = Counter(folder.rpartition("=")[2] for folder in ledger.folders)
    fragmented_months = [
        month
        for month, count in fragment_counts.items()
        if count > MAX_PIECES_PER_MONTH
    ]
    if fragmented_months:
        predicates = (
            f"month_start <=> try_cast({literal(month)} AS DATE)"
            for month in fragmented_months
        )
        grouped_masks = (
            ledger.read()
            .filter(" OR ".join(predicates))
            .groupBy("month_start", "block")
        )
        ledger.replace_partitions(
            grouped_masks.agg(*named_columns(seen="bit_or(seen)")), notes=ledger.notes
        )


def _filter_unseen_events(
    events_df: DataFrame, batch_masks_df: DataFrame, seen_masks_df: DataFrame
) -> DataFrame:
    replay_masks_df = (
        batch_masks_df.join(
            seen_masks_df.selectExpr("block", "seen AS seen_before"), "block"
        )
        .groupBy("block")
        .agg(*named_columns(replayed="bit_or(seen & seen_before)"))
        .filter("replayed <> 0")
    )
    events_df = events_df.selectExpr("*", f"{id_block('event_id')} AS block")
    joined_df = lookup_join(
        events_df, replay_masks_df, ["block"], "left", spread_by="event_id"
    )
    return joined_df.filter(f"NOT {is_in_mask('event_id', 'replayed')}").drop(
        "block", "replayed"
    )
