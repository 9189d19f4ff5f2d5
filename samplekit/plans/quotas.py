"""Sample planning: quota allocation, oversampling and sampling strategy comparison."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions.arithmetic import ceil_div
from samplekit.functions.sql import literal, named_columns, explode_records, total
from samplekit.operators.allocation import (
    capped_largest_remainder,
    largest_remainder,
    sample_size,
    sample_size_expr,
)
from samplekit.plans.frame import frame
from samplekit.runs import job
from samplekit.sources.scratch import materialise, materialise_and_aggregate
from samplekit.sources.warehouse import Warehouse

PROVIDER_CELL = ("age_bin", "ses_category")
PLAUSIBLE_MATCH_PCTS = (30, 40, 50, 60, 70)


def count_strata(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the subscriber lines in each stratum as ``stratum_n``."""
    return lines.groupBy(*group_cols).agg(*named_columns(stratum_n="count(*)"))


def brand_strata(
    lines: DataFrame,
    group_cols: Sequence[str],
    target: int = defaults.BRAND_TARGET,
    fallback_rate: Fraction = defaults.SMALL_POPULATION_RATE,
) -> DataFrame:
    """Count lines per brand and stratum, and add each brand's size and ``target``."""
    return (
        count_strata(lines, [*group_cols, "brand"])
        .selectExpr("*", "sum(stratum_n) OVER (PARTITION BY brand) AS brand_n")
        .selectExpr(
            "*", f"{sample_size_expr('brand_n', target, fallback_rate)} AS target"
        )
    )


def with_proportional_quota(
    strata: DataFrame, within: Sequence[str] = ("brand",)
) -> DataFrame:
    """Allocate each brand's ``target`` across its strata in proportion to their sizes."""
    return largest_remainder(
        strata,
        weight="stratum_n",
        slots="target",
        tie_break=["stratum_key"],
        within=within,
    )


def with_target_matches(strata: DataFrame) -> DataFrame:
    """Add ``wanted``, the stratum's proportional share of its brand's match target, rounded up."""
    return strata.selectExpr(
        "*", f"{ceil_div('target * stratum_n', 'brand_n')} AS wanted"
    )


def unstratified_size(frame_size: int, size: int) -> int:
    """Return the sample size for a frame of ``frame_size`` lines without per-brand targets."""
    return sample_size(frame_size, size, defaults.SMALL_POPULATION_RATE)


def provider_cells(strata: DataFrame, targets: DataFrame) -> tuple[DataFrame, int]:
    """Return the provider's target cells with ``available`` line counts, and the frame size.

    ``strata`` must hold the frame counts in ``stratum_n``, at provider cell granularity or finer.
    """
    cell_counts, totals = materialise_and_aggregate(
        strata.groupBy(*PROVIDER_CELL).agg(*named_columns(available="sum(stratum_n)")),
        frame_n=total("available"),
    )
    cells = (
        targets.filter("target_weight > 0")
        .join(cell_counts, list(PROVIDER_CELL), "left")
        .selectExpr(
            *PROVIDER_CELL, "target_weight", "coalesce(available, 0) AS available"
        )
    )
    return cells, totals["frame_n"]


def allocate_provider_quotas(cells: DataFrame, n: int) -> DataFrame:
    """Allocate ``n`` by the provider's weights, and split each quota into planned and shortfall."""
    quotas = largest_remainder(
        cells, weight="target_weight", slots=n, tie_break=PROVIDER_CELL
    )
    return quotas.selectExpr(
        *PROVIDER_CELL,
        "quota",
        "available",
        "least(quota, available) AS planned",
        "greatest(quota - available, 0) AS shortfall",
    )


@job
def stratum_quotas(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = defaults.SNAPSHOT_START_DATE,
    target: int = defaults.BRAND_TARGET,
) -> DataFrame:
    """Compute proportional stratum quotas that sum exactly to each brand's target.

    A brand with fewer lines than ``target`` uses 20% of its lines as the target instead.
    """
    lines = frame(Warehouse(spark, data_dir), since)
    return with_proportional_quota(brand_strata(lines, ["stratum_key"], target))


@job
def quota_shortfall(
    spark: SparkSession, data_dir: str, *, size: int = defaults.SAMPLE_SIZE
) -> DataFrame:
    """Convert the provider's target distribution to quotas and report each cell's shortfall."""
    warehouse = Warehouse(spark, data_dir)
    strata = count_strata(frame(warehouse), PROVIDER_CELL)
    cells, frame_size = provider_cells(strata, warehouse.read("quota_targets"))
    return allocate_provider_quotas(cells, unstratified_size(frame_size, size))


@job
def capped_quota_reallocation(
    spark: SparkSession, data_dir: str, *, size: int = defaults.SAMPLE_SIZE
) -> DataFrame:
    """Cap quotas at cell capacity and reallocate the shortfall to preserve the sample size."""
    warehouse = Warehouse(spark, data_dir)
    strata = count_strata(frame(warehouse), PROVIDER_CELL)
    cells, frame_size = provider_cells(strata, warehouse.read("quota_targets"))
    quotas = capped_largest_remainder(
        materialise(cells),
        weight="target_weight",
        capacity="available",
        slots=unstratified_size(frame_size, size),
        tie_break=PROVIDER_CELL,
    )
    return quotas.select(*PROVIDER_CELL, "available", "quota", "closed_in_round")


@job
def oversampling_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    target: int = defaults.BRAND_TARGET,
    match_pcts: Sequence[int] = PLAUSIBLE_MATCH_PCTS,
) -> DataFrame:
    """Estimate the lines to submit per brand and province for ``target`` matches per brand."""
    segments = brand_strata(frame(Warehouse(spark, data_dir)), ["province"], target)
    return (
        with_target_matches(segments)
        .selectExpr(
            "brand",
            "province",
            f"explode(array({', '.join(map(literal, match_pcts))})) AS match_pct",
            "stratum_n AS frame_n",
            "wanted",
        )
        .selectExpr("*", f"{ceil_div('wanted * 100', 'match_pct')} AS raw_n")
        .selectExpr(
            "*",
            "raw_n <= frame_n AS feasible",
            "sum(raw_n) OVER (PARTITION BY brand, match_pct) AS brand_raw_n",
        )
    )


@job
def strategy_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = defaults.SAMPLE_SIZE,
    target: int = defaults.BRAND_TARGET,
) -> DataFrame:
    """Compare random, stratified and quota sampling without drawing a sample.

    ``match_pct`` is the expected match rate based on the provider's estimates, ``multiplier`` is
    the required oversampling factor, and ``mix_overlap`` is the overlap, from 0 to 1, between the
    sample and population distributions of age and socioeconomic status (SES).
    """
    warehouse = Warehouse(spark, data_dir)
    targets = warehouse.read("quota_targets")
    strata = brand_strata(frame(warehouse), ["stratum_key", *PROVIDER_CELL], target)
    strata = materialise(with_proportional_quota(strata))
    target_cells, frame_size = provider_cells(strata, targets)
    n = unstratified_size(frame_size, size)
    cells = (
        strata.groupBy(*PROVIDER_CELL)
        .agg(*named_columns(cell_n="sum(stratum_n)", stratified_n="sum(quota)"))
        .join(allocate_provider_quotas(target_cells, n), list(PROVIDER_CELL), "left")
        .join(targets, list(PROVIDER_CELL), "left")
    )

    # In expectation, a random sample has the same distribution as the frame.
    count_exprs = {
        "random": "cell_n",
        "stratified": "stratified_n",
        "quota": "coalesce(planned, 0)",
    }
    size_cols = named_columns(
        **{f"{name}_size": f"sum({expr}) OVER ()" for name, expr in count_exprs.items()}
    )
    match_pct = f"coalesce(expected_match_pct, {defaults.LOW_MATCH_PCT})"
    strategy_metrics = explode_records(
        {
            "strategy": literal(name),
            "sample_n": f"{n}L" if name == "random" else total(expr),
            "match_pct": f"try_divide(sum({expr} * {match_pct}), sum({expr}))",
            "multiplier": f"try_divide(100 * sum({expr}), sum({expr} * {match_pct}))",
            "mix_overlap": (
                f"sum(least({expr} * try_divide({frame_size}, {name}_size), cell_n))"
                f" FILTER (WHERE {name}_size > 0) / nullif({frame_size}, 0)"
            ),
        }
        for name, expr in count_exprs.items()
    )
    return cells.select("*", *size_cols).select(strategy_metrics)
