"""Sample each wave from people not yet submitted, deliver it and append it to the history.

The ``history`` table is initialised with the waves sent so far. Pass it as ``history_path`` to any
job that reads the stored sample, such as match rates or model training, to include the new waves.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions.attributes import stratum_key, get_stratum_columns
from samplekit.functions.dates import utc_date
from samplekit.functions.identifiers import BRAND_PREFIXES
from samplekit.functions.lottery import sha256_sampling_order
from samplekit.functions.sql import literal, named_columns, total
from samplekit.operators.draw import draw_per_stratum
from samplekit.operators.joins import lookup_join
from samplekit.operators.rows import collect_summary, first_per_key, collect_aggregates
from samplekit.plans import quotas as planning
from samplekit.plans.frame import (
    SAMPLE_COLUMNS,
    join_frame_sources,
    identities,
    join_by_person,
    profiles,
)
from samplekit.plans.gate import enforce_quality_gate
from samplekit.plans.handoff import (
    PLACEHOLDER_SALT,
    SHARED_COLUMNS,
    delivery_layout,
    pseudonymise_sample,
    reads_back_as,
)
from samplekit.plans.universe import log_eligibility_counts, with_eligibility_verdict
from samplekit.runs import Run, job
from samplekit.sources.outbox import Outbox
from samplekit.sources.scratch import materialise
from samplekit.sources.tables import StoredTable
from samplekit.sources.warehouse import Warehouse

STRATEGIES = ("stratified", "random", "quota")
WAVE_STRATA = ("province", "ses_category")
WAVE_DATES = (date(2026, 4, 8), date(2026, 4, 15))

_HISTORY_COLUMNS = (*SAMPLE_COLUMNS, "wave", "submitted_on")


@dataclass(frozen=True)
class _WaveDesign:
    """Sampling parameters and delivery fields for a wave, excluding the submission date."""

    strategy: str
    strata: tuple[str, ...]
    target: int
    seed: str
    fields: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.strategy not in STRATEGIES:
            raise ValueError(
                f"the strategy is one of {STRATEGIES}, not {self.strategy!r}"
            )

    @property
    def cells(self) -> tuple[str, ...]:
        """The columns that define the quota cells."""
        if self.strategy == "quota":
            return planning.PROVIDER_CELL
        return get_stratum_columns(self.strata if self.strategy == "stratified" else ())


@job
def send_wave(
    spark: SparkSession,
    data_dir: str,
    *,
    submitted_on: date,
    strategy: str = "stratified",
    strata: Sequence[str] = WAVE_STRATA,
    target: int = defaults.BRAND_TARGET,
    seed: str = defaults.AUDIT_SEED,
    salt: str = PLACEHOLDER_SALT,
    fields: Sequence[str] = SHARED_COLUMNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Sample, validate and deliver the next wave, append it to ``history``, and return its rows.

    Samples ``target`` people per brand who are eligible on ``submitted_on``, excluding previously
    sent phone numbers and ids, using the published hash ordering of ``auditable_person_draw``. The
    ``strategy`` is ``stratified`` (proportional to the ``strata``), ``random`` (within each brand)
    or ``quota`` (the provider's target distribution across both brands). A wave that fails its
    quality gate is neither delivered nor appended. The job is idempotent per date: a rerun resumes
    or returns that date's wave.
    """
    run = Run(spark, "send_wave", output_dir)
    design = _WaveDesign(strategy, tuple(strata), target, seed, tuple(fields))
    history = _send_waves(run, Warehouse(spark, data_dir), [submitted_on], design, salt)
    return history.read().filter(f"wave = {history.notes['waves'][str(submitted_on)]}")


@job
def wave_cycle_run(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: Sequence[date] = WAVE_DATES,
    target: int = defaults.BRAND_TARGET,
    seed: str = defaults.AUDIT_SEED,
    salt: str = PLACEHOLDER_SALT,
    fields: Sequence[str] = SHARED_COLUMNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Send a stratified wave on each of the ``dates`` and join provider responses to the history.

    Each submitted line and person is joined to that person's responses received on or after the
    submission date. Per-wave match rates are stored as ``match_rates``. See ``send_wave`` for how
    a wave is sampled and delivered.
    """
    run = Run(spark, "wave_cycle_run", output_dir)
    warehouse = Warehouse(spark, data_dir)
    design = _WaveDesign("stratified", WAVE_STRATA, target, seed, tuple(fields))
    history = _send_waves(run, warehouse, dates, design, salt)
    provider_returns = warehouse.read("provider_returns")
    match_results = run.publish(
        "answers", _with_answers(history.read(), provider_returns)
    )
    by_wave_and_person = match_results.filter("nik IS NOT NULL").groupBy("wave", "nik")
    match_rates = (
        by_wave_and_person.agg(*named_columns(matched="bool_or(is_matched)"))
        .groupBy("wave")
        .agg(*named_columns(n_submitted="count(*)", match_rate="avg(int(matched))"))
    )
    run.record(
        "match_rates", waves=collect_summary(run.publish("match_rates", match_rates))
    )
    return match_results


def _send_waves(
    run: Run,
    warehouse: Warehouse,
    dates: Sequence[date],
    design: _WaveDesign,
    salt: str,
) -> StoredTable:
    layout = delivery_layout(design.fields)
    history = run.table("history")
    if not history.exists:
        history.replace(
            warehouse.sample().select(*_HISTORY_COLUMNS), notes={"waves": {}}
        )
    # Eligibility for sharing must be evaluated on current source data, never a cached snapshot.
    warehouse = warehouse.live()

    @cache
    def get_frame_with_ages() -> DataFrame:
        return materialise(
            join_frame_sources(identities(warehouse), profiles(warehouse), also=["age"])
        )

    for day in dates:
        sent_waves = history.notes["waves"]
        max_wave = collect_aggregates(history.read(), wave="coalesce(max(wave), 0)")[
            "wave"
        ]
        wave = sent_waves.get(str(day), max([max_wave, *sent_waves.values()]) + 1)
        step = Run(run.spark, run.job_name, f"{run.folder.path}/waves/{day}")
        step.fix_design(wave=wave, **vars(design))
        if str(day) in sent_waves:
            continue
        if not (raw_sample := step.table("raw_sample")).exists:
            candidates = _select_candidates(
                step, warehouse, get_frame_with_ages(), history.read(), day
            )
            raw_sample.replace(_draw_sample(step, warehouse, candidates, design))
        quotas = step.table("quotas").read()
        n_rows = enforce_quality_gate(
            step, raw_sample.read(), quotas, defaults.MAX_MISSING_PCT, design.cells
        )

        wave_df = raw_sample.read().select(
            "*", *named_columns(wave=literal(wave), submitted_on=literal(day))
        )
        delivery_df = pseudonymise_sample(run, wave_df, salt, "wave").select(
            "wave", *layout.columns
        )
        Outbox(run, layout).deliver(delivery_df, reads_back_as(delivery_df), [wave])
        history.append(wave_df, notes={"waves": {**sent_waves, str(day): wave}})
        run.record(
            "wave_sent",
            wave=wave,
            submitted_on=day,
            n_rows=n_rows,
            fields=layout.columns,
        )
    return history


def _select_candidates(
    step: Run, warehouse: Warehouse, lines: DataFrame, history: DataFrame, day: date
) -> DataFrame:
    """Return one eligible line per person not yet submitted, and log exclusion counts by reason."""

    def get_sent_keys(column: str) -> DataFrame:
        return history.selectExpr(column, f"true AS sent_{column}").distinct()

    verdicts = with_eligibility_verdict(lines, warehouse, day).join(
        get_sent_keys("msisdn"), "msisdn", "left"
    )
    verdict_expr = (
        "if(verdict = 'eligible' AND (sent_msisdn OR sent_nik), 'sent_before', verdict)"
    )
    verdicts = join_by_person(verdicts, get_sent_keys("nik"))
    verdicts = materialise(
        verdicts.selectExpr(*SAMPLE_COLUMNS, f"{verdict_expr} AS verdict")
    )
    log_eligibility_counts(step, verdicts, as_of=day)
    eligible = verdicts.filter("verdict = 'eligible'").drop("verdict")
    return materialise(first_per_key(eligible, ["nik"], ["msisdn"]))


def _draw_sample(
    step: Run, warehouse: Warehouse, people: DataFrame, design: _WaveDesign
) -> DataFrame:
    key_expr = f"{stratum_key(design.cells)} AS stratum_key"
    max_drawn = design.target * len(BRAND_PREFIXES)
    people = people.selectExpr("*", key_expr)
    if design.strategy == "quota":
        counts = planning.count_strata(people, design.cells)
        cells, n_people = planning.provider_cells(
            counts, warehouse.read("quota_targets")
        )
        allocation = planning.allocate_provider_quotas(
            cells, planning.unstratified_size(n_people, max_drawn)
        )
        quotas = allocation.selectExpr(
            key_expr, "planned AS quota", "available AS stratum_n"
        )
    else:
        strata = planning.brand_strata(people, ["stratum_key"], design.target)
        quotas = planning.with_proportional_quota(strata)
    quotas = step.table("quotas").replace(quotas, notes={"seed": design.seed}).read()
    sampling_order = sha256_sampling_order("nik", design.seed)
    sample = draw_per_stratum(
        people, quotas, ["stratum_key"], sampling_order, max_drawn=max_drawn
    )
    return sample.select(*SAMPLE_COLUMNS)


def _with_answers(history: DataFrame, provider_returns: DataFrame) -> DataFrame:
    """Return each submission with its response count and match flag.

    Responses are pre-aggregated by person and day to limit join fan-out on placeholder ids.
    """
    submissions = history.select("wave", "submitted_on", "msisdn", "nik").distinct()
    daily_counts = provider_returns.groupBy(
        "nik", *named_columns(day=utc_date("received_ts"))
    ).agg(
        *named_columns(
            n="count(DISTINCT return_id)",
            n_matched="count_if(match_status = 'matched')",
        )
    )
    join_keys = ["nik", "submitted_on"]
    response_counts = (
        history.select(*join_keys)
        .distinct()
        .join(daily_counts, "nik")
        .filter("day >= submitted_on")
        .groupBy(*join_keys)
        .agg(*named_columns(n_answers=total("n"), n_matched=total("n_matched")))
    )
    return lookup_join(
        submissions, response_counts, join_keys, "left", spread_by="msisdn"
    ).selectExpr(
        *submissions.columns,
        "coalesce(n_answers, 0) AS n_answers",
        "coalesce(n_matched, 0) > 0 AS is_matched",
    )
