"""Jobs that draw samples from the sampling frame.

Sampling is deterministic given the input lines and the seed: the same seed selects the same lines
regardless of row order or partitioning, and different seeds give independent samples. Stratified,
simple random and quota samples are written with all the columns needed for quality control and
hand-off. Samples shared outside the company must set ``only_eligible``, which applies the consent,
activity and age rules of ``eligible_universe`` on the ``as_of`` date.
"""

from datetime import date
from math import sqrt

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.errors import SourceError
from samplekit.functions.attributes import STRATUM_COLUMNS, bin_label
from samplekit.functions.dates import Period
from samplekit.functions.identifiers import BRAND_PREFIXES
from samplekit.functions.lottery import sha256_sampling_order, seeded_sampling_order
from samplekit.functions.sql import literal
from samplekit.operators.allocation import largest_remainder
from samplekit.operators.draw import draw_per_stratum, draw_simple_sample
from samplekit.operators.profiles import value_counts
from samplekit.operators.rows import collect_summary, first_per_key, collect_aggregates
from samplekit.plans import quotas as planning
from samplekit.plans.features import aggregate_line_signals
from samplekit.plans.frame import FRAME_SOURCES, SAMPLE_COLUMNS
from samplekit.plans.gate import enforce_quality_gate
from samplekit.plans.universe import get_candidate_lines
from samplekit.runs import Run, job
from samplekit.sources.scratch import (
    materialise,
    materialise_and_count,
    materialise_and_aggregate,
)
from samplekit.sources.warehouse import Warehouse

# Minimum quarterly spend for each usage tier.
USAGE_TIERS = {"none": None, "low": 1, "mid": 10_000, "high": 50_000}

BALANCE_DIMENSIONS = ("brand", "age_bin", "neighborhood_tier_grouped", "ses_category")


@job
def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = defaults.SNAPSHOT_START_DATE,
    until: date | None = None,
    target: int = defaults.BRAND_TARGET,
    seed: str = defaults.SEED,
    hard_cap: int | None = None,
    only_eligible: bool = False,
    as_of: date = defaults.RECENT_USAGE.end,
    stop_on_repeated_cells: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Draw ``target`` lines per brand in proportion to stratum size, and write them to ``sample``.

    Strata combine brand, province, persona, age bin, tier group and SES category, using snapshots
    from ``since`` to ``until``. The sources are validated before sampling and the sample
    afterwards. ``hard_cap`` limits the total size by scaling down brand targets before sampling.
    """
    run = Run(spark, "stratified_sample", output_dir)
    warehouse = Warehouse(spark, data_dir).checked(FRAME_SOURCES)
    _check_tier_lookup(run, warehouse.read("geohash_tier"), stop_on_repeated_cells)

    lines = get_candidate_lines(warehouse, only_eligible, as_of, since, until)
    brand_count_exprs = {
        brand: f"count_if(brand = {literal(brand)})" for brand in BRAND_PREFIXES
    }
    lines, brand_sizes = materialise_and_aggregate(lines, **brand_count_exprs)
    if brands_under_target := {
        brand: n for brand, n in brand_sizes.items() if n < target
    }:
        run.record(
            "brands_under_target",
            warn=True,
            target=target,
            frame_rows=brands_under_target,
        )
    strata = planning.brand_strata(lines, ["stratum_key"], target)
    if hard_cap is not None:
        strata = _cap_brand_targets(strata, hard_cap)
    quotas = materialise(planning.with_proportional_quota(strata))

    sampling_order = seeded_sampling_order("msisdn", seed)
    max_sample_size = target * len(BRAND_PREFIXES)
    sampled = draw_per_stratum(
        lines, quotas, ["stratum_key"], sampling_order, max_drawn=max_sample_size
    )
    sample = materialise(sampled.selectExpr(*SAMPLE_COLUMNS))
    n_rows = enforce_quality_gate(run, sample, quotas)
    published = run.publish(
        "sample", sample.orderBy(*STRATUM_COLUMNS, "msisdn"), seed=seed
    )
    run.record(
        "drawn", seed=seed, since=since, until=until, target=target, n_rows=n_rows
    )
    return published


def _cap_brand_targets(strata: DataFrame, hard_cap: int) -> DataFrame:
    """Return the strata with brand targets scaled to sum to at most ``hard_cap``."""
    brands = (
        strata.selectExpr("brand", "target AS wanted").filter("wanted > 0").distinct()
    )
    brands = brands.selectExpr(
        "*", f"least(sum(wanted) OVER (), {hard_cap:d}) AS allowed"
    )
    brand_quotas = largest_remainder(
        brands, weight="wanted", slots="allowed", tie_break=["brand"]
    )
    return strata.drop("target").join(
        brand_quotas.selectExpr("brand", "quota AS target"), "brand"
    )


def _check_tier_lookup(run: Run, tiers: DataFrame, fail_on_duplicates: bool) -> None:
    counts = collect_aggregates(
        tiers, n_rows="count(*)", n_cells="count(DISTINCT geohash_6)"
    )
    if counts["n_rows"] != counts["n_cells"]:
        run.record("repeated_tier_cells", warn=True, **counts)
        if fail_on_duplicates:
            raise SourceError(
                "geohash_tier has {n_rows} rows for {n_cells} cells".format(**counts)
            )


@job
def simple_random_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = defaults.SAMPLE_SIZE,
    seed: str = defaults.SEED,
    only_eligible: bool = False,
    as_of: date = defaults.RECENT_USAGE.end,
    output_dir: str | None = None,
) -> DataFrame:
    """Draw a simple random sample of ``size`` lines and write it to ``sample``.

    The first N lines by ``draw_no`` are also a random sample, usable as a pilot of any size.
    """
    run = Run(spark, "simple_random_sample", output_dir)
    lines = get_candidate_lines(Warehouse(spark, data_dir), only_eligible, as_of)
    lines, frame_size = materialise_and_count(lines)
    n = planning.unstratified_size(frame_size, size)
    sampled = draw_simple_sample(
        lines, frame_size, n, seeded_sampling_order("msisdn", seed)
    )
    published = run.publish("sample", sampled, seed=seed)
    run.record("drawn", seed=seed, frame_rows=frame_size, n_rows=n)
    return published.select("draw_no", "msisdn", "nik", "brand", "stratum_key")


@job
def quota_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = defaults.SAMPLE_SIZE,
    seed: str = defaults.SEED,
    only_eligible: bool = False,
    as_of: date = defaults.RECENT_USAGE.end,
    output_dir: str | None = None,
) -> DataFrame:
    """Draw a sample using the provider's age and SES quotas, and write it to ``sample``.

    The quotas favour the cells the provider covers best, trading representativeness for match rate;
    use ``inclusion_probability`` to reweight the sample. Cells with too few lines are sampled in
    full and logged.
    """
    run = Run(spark, "quota_sample", output_dir)
    warehouse = Warehouse(spark, data_dir)
    cell_cols = planning.PROVIDER_CELL
    lines = materialise(
        get_candidate_lines(warehouse, only_eligible, as_of).drop("stratum_key")
    )
    cells, frame_size = planning.provider_cells(
        planning.count_strata(lines, cell_cols), warehouse.read("quota_targets")
    )
    allocation = materialise(
        planning.allocate_provider_quotas(
            cells, planning.unstratified_size(frame_size, size)
        )
    )
    if shortfall_cells := collect_summary(allocation.filter("shortfall > 0")):
        run.record("short_cells", warn=True, cells=shortfall_cells)

    quotas = allocation.selectExpr(
        *cell_cols, "planned AS quota", "available AS stratum_n"
    )
    sampled = draw_per_stratum(
        lines, quotas, cell_cols, seeded_sampling_order("msisdn", seed), max_drawn=size
    )
    sample = sampled.selectExpr(
        *SAMPLE_COLUMNS, "quota / stratum_n AS inclusion_probability"
    )
    published = run.publish("sample", sample, seed=seed)
    run.record("drawn", seed=seed, frame_rows=frame_size)
    return published.select(
        "msisdn", "nik", "brand", *cell_cols, "inclusion_probability"
    )


@job
def usage_tier_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = defaults.SAMPLE_SIZE,
    period: Period = defaults.RECENT_USAGE,
    seed: str = defaults.SEED,
    only_eligible: bool = False,
    as_of: date = defaults.RECENT_USAGE.end,
) -> DataFrame:
    """Draw a proportional sample stratified by province and recent spend, a proxy for income."""
    warehouse = Warehouse(spark, data_dir)
    stratum_cols = ["province", "usage_tier"]
    lines, frame_size = materialise_and_count(
        get_candidate_lines(warehouse, only_eligible, as_of)
        .join(
            aggregate_line_signals(
                warehouse, period, ["spend"], accounts_suffice=False
            ),
            "msisdn",
            "left",
        )
        .selectExpr("msisdn", "coalesce(spend, 0) AS spend", "province")
        .selectExpr("*", f"{bin_label('spend', USAGE_TIERS)} AS usage_tier")
    )
    n = planning.unstratified_size(frame_size, size)
    strata = planning.count_strata(lines, stratum_cols)
    quotas = largest_remainder(
        strata, weight="stratum_n", slots=n, tie_break=stratum_cols
    )
    sampled = draw_per_stratum(
        lines, quotas, stratum_cols, seeded_sampling_order("msisdn", seed), max_drawn=n
    )
    return sampled.select("msisdn", "spend", *stratum_cols, "stratum_n")


@job
def auditable_person_draw(
    spark: SparkSession,
    data_dir: str,
    *,
    target: int = defaults.BRAND_TARGET,
    seed: str = defaults.AUDIT_SEED,
    only_eligible: bool = False,
    as_of: date = defaults.RECENT_USAGE.end,
    output_dir: str | None = None,
) -> DataFrame:
    """Draw a stratified sample of people that an auditor can reproduce without Spark.

    Lines are deduplicated by ``nik``, keeping the smallest MSISDN. People are ranked by the SHA-256
    hash of ``nik||seed``, and the lowest hashes in each stratum are selected. Writes ``sample`` and
    ``quotas``, both with the seed.
    """
    run = Run(spark, "auditable_person_draw", output_dir)
    columns = ("nik", "msisdn", "brand", "stratum_key")
    lines = get_candidate_lines(
        Warehouse(spark, data_dir), only_eligible, as_of
    ).select(*columns)
    people = materialise(first_per_key(lines, ["nik"], ["msisdn"]))
    strata = planning.brand_strata(people, ["stratum_key"], target)
    quotas = run.publish("quotas", planning.with_proportional_quota(strata), seed=seed)

    sampling_order = sha256_sampling_order("nik", seed)
    max_sample_size = target * len(BRAND_PREFIXES)
    sampled = draw_per_stratum(
        people, quotas, ["stratum_key"], sampling_order, max_drawn=max_sample_size
    )
    sample = sampled.selectExpr(
        *columns, f"{sampling_order.ticket} AS ticket", "draw_no"
    )
    published = run.publish("sample", sample, seed=seed)
    run.record("drawn", seed=seed, target=target)
    return published


@job
def qc_redraw_loop(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = defaults.SAMPLE_SIZE,
    seed: str = defaults.SEED,
    max_attempts: int = 20,
    standard_errors: float = 2.0,
    only_eligible: bool = False,
    as_of: date = defaults.RECENT_USAGE.end,
    output_dir: str | None = None,
) -> DataFrame:
    """Draw simple random samples until one is balanced, and write it to ``sample``.

    A sample is balanced if its count for every brand, age bin, tier group and SES category is
    within ``standard_errors`` standard errors of the count expected from the frame. If all attempts
    fail, the last sample is returned with ``passed`` false and is not written.
    """
    if max_attempts < 1:
        raise ValueError("at least one attempt is needed")
    run = Run(spark, "qc_redraw_loop", output_dir)
    lines = get_candidate_lines(Warehouse(spark, data_dir), only_eligible, as_of)
    lines = materialise(lines.select("msisdn", *BALANCE_DIMENSIONS))
    frame_counts = _balance_counts(lines)
    frame_size = sum(
        count for (dimension, _), count in frame_counts.items() if dimension == "brand"
    )
    n = planning.unstratified_size(frame_size, size)

    def is_within_tolerance(sample_count: int, frame_count: int) -> bool:
        proportion = frame_count / frame_size
        std_error = sqrt(n * proportion * (1 - proportion) * (1 - n / frame_size))
        return abs(sample_count - n * proportion) <= 0.5 + standard_errors * std_error

    for attempt in range(1, max_attempts + 1):
        attempt_seed = f"{seed}/{attempt}"
        sample = materialise(
            draw_simple_sample(
                lines, frame_size, n, seeded_sampling_order("msisdn", attempt_seed)
            )
        )
        sample_counts = _balance_counts(sample)
        failed_values = [
            value
            for value, frame_count in sorted(frame_counts.items())
            if not is_within_tolerance(sample_counts.get(value, 0), frame_count)
        ]
        run.record(
            "attempt", attempt=attempt, seed=attempt_seed, failed_values=failed_values
        )
        if not failed_values:
            break

    result = sample.selectExpr(
        "draw_no",
        "msisdn",
        *BALANCE_DIMENSIONS,
        f"{attempt} AS attempt",
        f"{not failed_values} AS passed",
    )
    return result if failed_values else run.publish("sample", result, seed=attempt_seed)


def _balance_counts(lines: DataFrame) -> dict[tuple[str, str], int]:
    counts = collect_summary(value_counts(lines, BALANCE_DIMENSIONS))
    return {(row["dimension"], row["value"]): row["n"] for row in counts}
