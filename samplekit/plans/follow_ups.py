"""Follow-up sampling based on the provider's results for earlier waves."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from samplekit import defaults
from samplekit.functions.arithmetic import ceil_div
from samplekit.functions.lottery import seeded_sampling_order
from samplekit.functions.sql import literal, named_columns, total
from samplekit.operators.allocation import capped_largest_remainder
from samplekit.operators.draw import draw_per_stratum
from samplekit.operators.rows import collect_summary, collect_aggregates
from samplekit.plans.frame import SAMPLE_COLUMNS, frame, join_by_person
from samplekit.plans.labels import get_incomes_for_year, matched_people
from samplekit.plans.quotas import (
    brand_strata,
    count_strata,
    unstratified_size,
    with_target_matches,
)
from samplekit.plans.universe import get_candidate_lines
from samplekit.runs import Run, job
from samplekit.sources.scratch import materialise, materialise_and_aggregate
from samplekit.sources.warehouse import Warehouse

_CELL = ["brand", "ses_category"]
_LINE_COLUMNS = ("msisdn", "nik", *_CELL)

# Standard deviations are rounded to thousandths of their mean, so allocation weights are integers.
_SPREAD_STEPS = 1000


@job
def match_adjusted_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    target: int = defaults.BRAND_TARGET,
    min_match_pct: int = defaults.LOW_MATCH_PCT,
    max_match_pct: int = defaults.HIGH_MATCH_PCT,
    seed: str = defaults.SEED,
    only_eligible: bool = False,
    as_of: date = defaults.RECENT_USAGE.end,
) -> DataFrame:
    """Oversample each brand/SES cell by its inverse past match rate to keep labels proportional.

    Rates are clamped to ``min_match_pct`` and ``max_match_pct`` so one bad wave cannot overinflate
    a cell's quota. A cell that was never submitted uses the lower bound.
    """
    warehouse = Warehouse(spark, data_dir)
    lines = materialise(
        get_candidate_lines(warehouse, only_eligible, as_of).select(*_LINE_COLUMNS)
    )
    match_history = (
        warehouse.sample()
        .filter("nik IS NOT NULL")
        .select("nik", *_CELL)
        .distinct()
        .join(matched_people(warehouse), "nik", "left")
        .groupBy(*_CELL)
        .agg(*named_columns(n_sent="count(*)", n_matched="count(matched)"))
    )
    # Keep the rate as an integer ratio, since 21 / 0.7 is just over 30 in floating point.
    numerator = f"least(greatest(100 * n_matched, {min_match_pct} * n_sent), {max_match_pct} * n_sent)"
    denominator = "(100 * n_sent)"
    quotas = (
        with_target_matches(brand_strata(lines, ["ses_category"], target))
        .join(match_history, _CELL, "left")
        .fillna({"n_sent": 1, "n_matched": 0})
        .select(
            "*",
            *named_columns(
                rate=f"{numerator} / {denominator}",
                quota=ceil_div(f"wanted * {denominator}", numerator),
            ),
        )
    )
    sampled = draw_per_stratum(
        lines, quotas, _CELL, seeded_sampling_order("msisdn", seed)
    )
    return sampled.select(*_LINE_COLUMNS, "wanted", "rate")


@job
def replacement_wave_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: str = defaults.SEED,
    only_eligible: bool = False,
    as_of: date = defaults.RECENT_USAGE.end,
    history_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replace the last wave's unmatched lines with new people from the same brand/SES cell.

    Previously submitted phone numbers and people are excluded. The new wave is written to
    ``waves``; a rerun overwrites only its partition. It is suitable for delivery only with
    ``only_eligible``, which applies the consent, activity and age rules on the ``as_of`` date.
    """
    run = Run(spark, "replacement_wave_sample", output_dir)
    warehouse = Warehouse(spark, data_dir, history_path=history_path)
    sample = warehouse.sample()
    last_wave = collect_aggregates(sample, wave="coalesce(max(wave), 0)")["wave"]

    last_wave_lines = (
        sample.filter(f"wave = {last_wave}").select(*_LINE_COLUMNS).distinct()
    )
    unmatched = join_by_person(last_wave_lines, matched_people(warehouse), "left_anti")
    lines = get_candidate_lines(warehouse, only_eligible, as_of).drop("stratum_key")
    unsampled_lines = lines.join(
        sample.select("msisdn").distinct(), "msisdn", "left_anti"
    )
    candidates = materialise(
        join_by_person(unsampled_lines, sample.select("nik").distinct(), "left_anti")
    )
    quotas = materialise(
        unmatched.filter("ses_category IS NOT NULL")
        .groupBy(*_CELL)
        .agg(*named_columns(quota="count(DISTINCT msisdn)"))
        .join(count_strata(candidates, _CELL), _CELL, "left")
        .fillna({"stratum_n": 0})
    )
    cells = collect_summary(
        quotas.selectExpr(*_CELL, "quota AS needed", "stratum_n AS candidates")
    )
    if shortfall_cells := [
        cell for cell in cells if cell["candidates"] < cell["needed"]
    ]:
        run.record("short_cells", warn=True, cells=shortfall_cells)

    wave = last_wave + 1
    n_needed = sum(cell["needed"] for cell in cells)
    sampling_order = seeded_sampling_order("msisdn", f"{seed}/wave-{wave}")
    replacements = draw_per_stratum(
        candidates, quotas, _CELL, sampling_order, max_drawn=n_needed
    )
    new_wave = replacements.selectExpr(
        f"{wave} AS wave", *SAMPLE_COLUMNS, "quota AS needed"
    )
    table = run.table("waves", partition_by="wave")
    table.replace_partitions(new_wave, values=[wave], notes={"seed": seed})
    run.record("drawn", seed=seed, wave=wave, needed=n_needed)
    return (
        table.read().filter(f"wave = {wave}").select("wave", *_LINE_COLUMNS, "needed")
    )


@job
def neyman_quotas(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = defaults.SAMPLE_SIZE,
    min_labelled_people: int = 10,
) -> DataFrame:
    """Allocate a sample across brand/SES cells to minimise the variance of estimated mean income.

    A cell's quota is proportional to its size times the standard deviation of its income labels
    (Neyman allocation), capped at its size. A cell with fewer than ``min_labelled_people`` labels
    uses the mean standard deviation of the others; with no labels, allocation is proportional.
    """
    warehouse = Warehouse(spark, data_dir)
    income_sd_expr = (
        f"if(count(*) >= {min_labelled_people}, stddev_samp(annual_income), NULL)"
    )
    income_sd_by_cell = (
        warehouse.sample()
        .select("nik", *_CELL)
        .distinct()
        .join(get_incomes_for_year(warehouse), "nik")
        .groupBy(*_CELL)
        .agg(*named_columns(income_sd=income_sd_expr))
    )
    cells, totals = materialise_and_aggregate(
        count_strata(frame(warehouse), _CELL).join(income_sd_by_cell, _CELL, "left"),
        frame_n=total("stratum_n"),
        usual_sd="avg(income_sd)",
    )
    relative_sd = f"coalesce(try_divide(income_sd, {literal(totals['usual_sd'])}), 1)"
    weight = f"greatest(bigint(round({_SPREAD_STEPS} * {relative_sd})), 1) * stratum_n"
    quotas = capped_largest_remainder(
        cells.selectExpr("*", f"{weight} AS weight"),
        weight="weight",
        capacity="stratum_n",
        slots=unstratified_size(totals["frame_n"], size),
        tie_break=_CELL,
    )
    return quotas.select(*_CELL, "stratum_n", "income_sd", "quota")
