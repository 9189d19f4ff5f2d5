"""Ingest dated warehouse snapshots into the project's tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from samplekit.concurrency import parallel_map
from samplekit.errors import SourceError
from samplekit.functions.dates import is_between
from samplekit.functions.identifiers import is_usable_msisdn
from samplekit.functions.sql import literal, named_columns
from samplekit.operators.rows import categories, union_all
from samplekit.runs import Run, job
from samplekit.sources.schemas import SNAPSHOT_DATES
from samplekit.sources.warehouse import Warehouse

_OUTCOMES = ("loaded", "quarantine")
_OUTCOME = f"if({is_usable_msisdn('msisdn')}, 'loaded', 'quarantine') AS outcome"
_COUNT_KEY = ["source_table", "snapshot_date"]

_LATEST_CLASS_SCHEMA = (
    "msisdn string, ses_category string, previous_category string,"
    " first_month date, last_month date, n_changes bigint"
)


@job
def source_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    only_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate and load the four snapshot sources by date, quarantining invalid MSISDNs.

    Each source gets a table under ``loaded`` and one under ``quarantine``, with values unchanged.
    Both are written in one pass. Reloading a date overwrites only that partition in both tables.
    Counts for the new files are upserted into ``counts``, which is returned for all dates.
    """
    run = Run(spark, "source_intake", output_dir)
    warehouse = Warehouse(spark, data_dir).checked(list(SNAPSHOT_DATES))

    def ingest_source(source: str) -> DataFrame:
        return _write_by_outcome(run, source, warehouse.read(source), only_date)

    aggs = named_columns(
        n_loaded="count_if(outcome = 'loaded')",
        n_quarantined="count_if(outcome = 'quarantine')",
        n_lines="count(DISTINCT if(outcome = 'loaded', msisdn, NULL))",
    )
    counts = (
        union_all(parallel_map(spark, ingest_source, SNAPSHOT_DATES))
        .groupBy(*_COUNT_KEY)
        .agg(*aggs)
    )
    if (counts_table := run.table("counts")).exists:
        existing_counts = counts_table.read().filter(
            f"snapshot_date IS DISTINCT FROM {literal(only_date)}"
        )
        counts = counts.unionByName(
            existing_counts.join(counts, _COUNT_KEY, "left_anti")
        )
    published_counts = run.publish("counts", counts)
    run.record("loaded", sources=list(SNAPSHOT_DATES), only_date=only_date)
    return published_counts


def _write_by_outcome(
    run: Run, source: str, df: DataFrame, only_date: date | None
) -> DataFrame:
    """Stage rows in one write, move each outcome's files to its table and return the stored MSISDNs."""
    date_col = SNAPSHOT_DATES[source]
    staging_dir = f"incoming/{run.run_id}/{source}"
    df = df.filter(is_between(date_col, only_date, only_date))
    classified = df.selectExpr("*", _OUTCOME).hint("rebalance", "outcome", date_col)
    classified.write.parquet(
        f"{run.folder.path}/{staging_dir}", partitionBy=["outcome", date_col]
    )
    partition_dirs = {
        name: run.folder.names_in(f"{staging_dir}/outcome={name}") for name in _OUTCOMES
    }
    dates = {
        folder.partition("=")[2]
        for folders in partition_dirs.values()
        for folder in folders
    }

    def commit_partitions(outcome: str) -> DataFrame:
        def move_staged_files(subfolder: str) -> None:
            if partition_dirs[outcome]:
                run.folder.move(
                    f"{staging_dir}/outcome={outcome}",
                    f"{outcome}/{source}/{subfolder}",
                )

        table = run.table(f"{outcome}/{source}", partition_by=date_col)
        metadata = named_columns(
            source_table=literal(source),
            snapshot_date=date_col,
            outcome=literal(outcome),
        )
        stored = table.adopt_partitions(
            df, move_staged_files, [only_date] if only_date else dates
        )
        return stored.select(*metadata, "msisdn")

    return union_all(parallel_map(run.spark, commit_partitions, _OUTCOMES))


@job
def latest_ses_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each line's latest socioeconomic (SES) category and change history into ``latest_ses``.

    Months are merged chronologically and committed one at a time, so a restart resumes from the
    first unmerged month. A late-arriving month triggers a full rebuild, because the change count
    depends on the merge order.
    """
    run = Run(spark, "latest_ses_merge", output_dir)
    ses_snapshots = Warehouse(spark, data_dir).read("subscriber_ses")
    ses_snapshots = ses_snapshots.filter("msisdn IS NOT NULL AND cat IS NOT NULL")
    table = run.table("latest_ses", schema=_LATEST_CLASS_SCHEMA)

    months = categories(ses_snapshots, "partition_month")
    merged = [date.fromisoformat(month) for month in table.notes.get("months", [])]
    pending = [month for month in months if month not in merged]
    current = table.read()
    if merged and pending and pending[0] < merged[-1]:
        if not set(merged) <= set(months):
            raise SourceError(
                f"{pending[0]} came late, and earlier merged months are gone"
            )
        run.record("rebuild", warn=True, late_month=pending[0])
        current, merged, pending = current.limit(0), [], months

    for month in pending:
        merged.append(month)
        updated = _merge_month(current, ses_snapshots, month)
        current = table.replace(
            updated, notes={"months": list(map(str, merged))}
        ).read()
    run.record("merged", months=pending)
    return current


def _merge_month(
    current: DataFrame, ses_snapshots: DataFrame, month: date
) -> DataFrame:
    snapshot = (
        ses_snapshots.filter(f"partition_month = {literal(month)}")
        .groupBy("msisdn")
        .agg(*named_columns(cat="min(cat)"))
    )
    return current.join(snapshot, "msisdn", "full").selectExpr(
        "msisdn",
        "coalesce(cat, ses_category) AS ses_category",
        "if(cat <> ses_category, ses_category, previous_category) AS previous_category",
        f"coalesce(first_month, {literal(month)}) AS first_month",
        f"if(cat IS NULL, last_month, {literal(month)}) AS last_month",
        "coalesce(n_changes, 0) + if(cat <> ses_category, 1, 0) AS n_changes",
    )
