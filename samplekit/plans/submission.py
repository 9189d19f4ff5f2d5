"""End-to-end pipeline from the warehouse to a recorded submission, as one restartable job."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions.attributes import (
    DEMOGRAPHICS,
    stratum_key,
    get_stratum_columns,
)
from samplekit.functions.identifiers import BRAND_PREFIXES
from samplekit.functions.lottery import seeded_sampling_order
from samplekit.functions.sql import is_in, named_columns
from samplekit.operators.draw import draw_per_stratum
from samplekit.plans.frame import FRAME_SOURCES, SAMPLE_COLUMNS
from samplekit.plans.gate import enforce_quality_gate
from samplekit.plans.handoff import (
    FIELD_PURPOSES,
    PLACEHOLDER_SALT,
    SHARED_COLUMNS,
    delivery_layout,
    pseudonymise_sample,
    reads_back_as,
)
from samplekit.plans.quotas import brand_strata, with_proportional_quota
from samplekit.plans.universe import build_eligibility_frame, log_eligibility_counts
from samplekit.runs import Run, job
from samplekit.sources.outbox import Outbox
from samplekit.sources.scratch import materialise
from samplekit.sources.warehouse import Warehouse

SUBMISSION_RECORD = "submission.json"


@dataclass(frozen=True)
class _SamplingDesign:
    """Parameters that determine which lines are sampled."""

    since: date
    target: int
    factor: Fraction
    seed: str
    strata: tuple[str, ...]
    provinces: tuple[str, ...]
    districts: tuple[str, ...]


@job
def validation_sampling_run(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = defaults.SNAPSHOT_START_DATE,
    target: int = defaults.BRAND_TARGET,
    factor: float = 2,
    seed: str = defaults.SEED,
    strata: Sequence[str] = DEMOGRAPHICS,
    provinces: Sequence[str] = (),
    districts: Sequence[str] = (),
    salt: str = PLACEHOLDER_SALT,
    fields: Sequence[str] = SHARED_COLUMNS,
    headers: Sequence[str] = (),
    file_format: str = "csv",
    delimiter: str = ",",
    provider_contact: str | None = None,
    answers_due: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Sample, validate, pseudonymise and deliver eligible lines, and record the submission.

    Each brand is oversampled to ``target`` times ``factor`` lines, since many will not be matched.
    Lines are allocated proportionally across ``strata``; stratifying only by ``brand`` gives a
    simple random sample per brand. The scope is limited to ``provinces`` and ``districts`` if
    given, and is nationwide otherwise. Output files contain the hashed MSISDN and the approved
    ``fields``. A failed quality gate stops the job before any file is delivered.

    Reruns with the same ``output_dir`` are idempotent: the job resumes after its last completed
    step, so no line is sampled or submitted twice. It fails if the existing files were modified or
    written with a different salt. Returns the delivered rows.
    """
    layout = delivery_layout(fields, headers, file_format, delimiter)
    run = Run(spark, "validation_sampling_run", output_dir)
    scope = tuple(sorted(provinces)), tuple(sorted(districts))
    design = _SamplingDesign(
        since, target, Fraction(str(factor)), seed, get_stratum_columns(strata), *scope
    )
    run.fix_design(**vars(design), **layout.describe())

    raw_sample = run.table("raw_sample")
    if not raw_sample.exists:
        warehouse = Warehouse(spark, data_dir).checked(
            [*FRAME_SOURCES, "subscriber_accounts"]
        )
        universe = _build_universe(run, warehouse, design)
        raw_sample.replace(_draw_sample(run, universe, design))

    sample = raw_sample.read()
    quotas = run.table("quotas").read()
    n_rows = enforce_quality_gate(
        run, sample, quotas, defaults.MAX_MISSING_PCT, design.strata
    )

    outbox = Outbox(run, layout)
    pseudonymised = pseudonymise_sample(run, sample, salt).select(*layout.columns)
    verify_delivery = reads_back_as(pseudonymised)
    if outbox.folders:
        verify_delivery(outbox.read(pseudonymised))
    else:
        run.record(
            "personal_fields", **{name: FIELD_PURPOSES[name] for name in layout.columns}
        )
        outbox.deliver(pseudonymised, verify_delivery)

    if not run.folder.has(SUBMISSION_RECORD):
        submission = {
            "run_id": run.run_id,
            "submitted_on": run.started.date(),
            "provider_contact": provider_contact,
            "answers_due": answers_due,
            "n_rows": n_rows,
            "folders": outbox.folders,
            "design": vars(design),
        }
        run.folder.create_json(SUBMISSION_RECORD, submission)
    return outbox.read(pseudonymised)


def _build_universe(
    run: Run, warehouse: Warehouse, design: _SamplingDesign
) -> DataFrame:
    """Return the frame's eligible, in-scope lines and log exclusion counts by reason."""
    status_expr = "verdict"
    if design.provinces or design.districts:
        scope_conditions = is_in("province", design.provinces), is_in(
            "kabupaten", design.districts
        )
        status_expr = (
            f"if({' OR '.join(scope_conditions)}, {status_expr}, 'out_of_scope')"
        )
    derived_cols = named_columns(
        stratum_key=stratum_key(design.strata), verdict=status_expr
    )
    eligibility_frame = build_eligibility_frame(warehouse, since=design.since)
    lines = materialise(eligibility_frame.select(*SAMPLE_COLUMNS, *derived_cols))
    log_eligibility_counts(run, lines)
    return lines.filter("verdict = 'eligible'")


def _draw_sample(run: Run, universe: DataFrame, design: _SamplingDesign) -> DataFrame:
    oversampled_target = ceil(design.target * design.factor)
    fallback_rate = defaults.SMALL_POPULATION_RATE * design.factor
    strata = brand_strata(universe, ["stratum_key"], oversampled_target, fallback_rate)
    quotas = run.publish("quotas", with_proportional_quota(strata))
    sampling_order = seeded_sampling_order("msisdn", design.seed)
    max_sample_size = oversampled_target * len(BRAND_PREFIXES)
    sampled = draw_per_stratum(
        universe, quotas, ["stratum_key"], sampling_order, max_drawn=max_sample_size
    )
    return sampled.selectExpr(*SAMPLE_COLUMNS)
