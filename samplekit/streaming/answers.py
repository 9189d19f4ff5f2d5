"""Incremental tracking of provider responses."""

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions.arithmetic import is_under_percent
from samplekit.functions.sql import named_columns
from samplekit.plans.labels import LATEST_ANSWER, HAS_INCOME, HAS_LABEL_KEY, LABEL_KEY
from samplekit.runs import Run, job
from samplekit.sources.schemas import ddl
from samplekit.sources.warehouse import Warehouse
from samplekit.streaming.batches import process_available_batches, upsert


@job
def stream_match_tracker(
    spark: SparkSession,
    data_dir: str,
    *,
    low_yield_pct: int = defaults.LOW_MATCH_PCT,
    history_path: str | None = None,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``tracker`` with per-wave counts of people with a response and people with a label.

    The ``answers`` table stores the latest response per person and year, so a withdrawal removes
    a label even if the responses arrive out of order.
    """
    run = Run(spark, "stream_match_tracker", output_dir)
    warehouse = Warehouse(spark, data_dir, history_path=history_path)
    submitted_df = warehouse.sample().select("wave", "nik").distinct()
    answers = run.table("answers", schema=ddl("provider_returns"))
    tracker = run.table("tracker")

    def refresh_tracker() -> None:
        yields_df = _wave_yields(submitted_df, answers.read(), low_yield_pct)
        tracker.replace(yields_df, notes={"run_id": run.run_id})

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(answers, batch_df, batch_id, _get_latest_answers)
        refresh_tracker()

    process_available_batches(
        run, warehouse.stream("provider_returns", files_per_batch), process_batch
    )
    # New waves must appear in the tracker even if no responses have arrived.
    if tracker.notes.get("run_id") != run.run_id:
        refresh_tracker()
    return tracker.read()


def _get_latest_answers(answers: DataFrame) -> DataFrame:
    latest_df = answers.groupBy(*LABEL_KEY).agg(*named_columns(answer=LATEST_ANSWER))
    return latest_df.select(*LABEL_KEY, "answer.*")


def _wave_yields(
    submitted_df: DataFrame, answers: DataFrame, low_yield_pct: int
) -> DataFrame:
    person_status_df = answers.groupBy("nik").agg(
        *named_columns(
            latest="max(received_ts)",
            labelled=f"bool_or({HAS_LABEL_KEY} AND {HAS_INCOME})",
        )
    )
    aggregates = named_columns(
        n_submitted="count(nik)",
        n_answered="count(latest)",
        n_labelled="count_if(labelled)",
        last_answer="max(latest)",
    )
    is_low_yield = is_under_percent(
        "n_labelled", "nullif(n_submitted, 0)", low_yield_pct
    )
    return (
        submitted_df.join(person_status_df, "nik", "left")
        .groupBy("wave")
        .agg(*aggregates)
        .selectExpr(
            "*",
            "try_divide(n_labelled, n_submitted) AS label_rate",
            f"{is_low_yield} AS low_yield",
        )
    )
