"""Streaming jobs over the daily identity extracts of both brands."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions.identifiers import BRAND_PREFIXES, msisdn_prefix
from samplekit.functions.lottery import SamplingOrder, seeded_sampling_order
from samplekit.functions.sql import named_columns
from samplekit.operators.draw import draw_per_stratum
from samplekit.operators.joins import lookup_join
from samplekit.plans.frame import SMALLEST_NIK, valid_registrations
from samplekit.plans.quotas import count_strata
from samplekit.runs import Run, job
from samplekit.sources.scratch import materialise
from samplekit.sources.warehouse import Warehouse
from samplekit.streaming.batches import StagedUpsert, process_available_batches, upsert

_IDENTITY_SCHEMA = (
    "msisdn string, nik string, brand string, first_seen date, last_seen date"
)
_SAMPLE_SCHEMA = "prefix string, slot int, brand string, msisdn string"
_N_PREFIXES = sum(map(len, BRAND_PREFIXES.values()))


def _stream_registrations(
    warehouse: Warehouse, since: date, files_per_batch: int | None
) -> DataFrame:
    return valid_registrations(
        lambda table: warehouse.stream(table, files_per_batch), since
    )


@job
def stream_valid_identities(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = defaults.SNAPSHOT_START_DATE,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``identities`` with each valid line's smallest ``nik`` and first/last seen dates."""
    run = Run(spark, "stream_valid_identities", output_dir)
    run.fix_design(since=since)
    registrations_df = _stream_registrations(
        Warehouse(spark, data_dir), since, files_per_batch
    ).selectExpr("msisdn", "nik", "brand", "dt_id AS first_seen", "dt_id AS last_seen")

    def merge_identities(df: DataFrame) -> DataFrame:
        aggregates = named_columns(
            nik=SMALLEST_NIK, first_seen="min(first_seen)", last_seen="max(last_seen)"
        )
        return df.groupBy("msisdn", "brand").agg(*aggregates).select(*df.columns)

    table = StagedUpsert(run, "identities", _IDENTITY_SCHEMA, merge_identities)
    process_available_batches(run, registrations_df, table.add)
    return table.finish()


@job
def stream_standing_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    per_prefix: int = 50,
    seed: str = defaults.SEED,
    since: date = defaults.SNAPSHOT_START_DATE,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update ``sample``, a reservoir sample of ``per_prefix`` valid lines per MSISDN prefix.

    The sample holds the lines with the lowest sampling keys seen so far. A line's key is
    deterministic, so arrival order and frequency do not bias selection, and the sample itself is
    the only state required.
    """
    run = Run(spark, "stream_standing_sample", output_dir)
    run.fix_design(per_prefix=per_prefix, seed=seed, since=since)
    table = run.table("sample", schema=_SAMPLE_SCHEMA)
    candidates_df = _stream_registrations(
        Warehouse(spark, data_dir), since, files_per_batch
    ).selectExpr(
        f"{msisdn_prefix('msisdn')} AS prefix", "int(NULL) AS slot", "brand", "msisdn"
    )
    sampling_order = seeded_sampling_order("msisdn", seed)

    def resample(df: DataFrame) -> DataFrame:
        lines_df = materialise(df.drop("slot").distinct())
        quotas_df = count_strata(lines_df, ["prefix"]).selectExpr(
            "*", f"{per_prefix:d}L AS quota"
        )
        max_drawn = per_prefix * _N_PREFIXES
        sample_df = draw_per_stratum(
            lines_df, quotas_df, ["prefix"], sampling_order, max_drawn=max_drawn
        )
        return sample_df.selectExpr("prefix", "int(draw_no) AS slot", "brand", "msisdn")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.exists:
            batch_df = _prefilter_candidates(
                batch_df, table.read().filter(f"slot = {per_prefix}"), sampling_order
            )
        upsert(table, batch_df, batch_id, resample)

    process_available_batches(run, candidates_df, process_batch)
    return table.read()


def _prefilter_candidates(
    candidates_df: DataFrame, last_slots_df: DataFrame, sampling_order: SamplingOrder
) -> DataFrame:
    """Drop candidates whose sampling key exceeds a full prefix's threshold, before any shuffle."""
    thresholds_df = last_slots_df.selectExpr(
        "prefix", f"{sampling_order.ticket} AS bar"
    )
    joined_df = lookup_join(
        candidates_df,
        thresholds_df,
        ["prefix"],
        "left",
        spread_by="msisdn",
        max_table_rows=_N_PREFIXES,
    )
    return joined_df.filter(f"bar IS NULL OR {sampling_order.ticket} <= bar").drop(
        "bar"
    )
