"""Integer allocation of sample slots across cells.

These operators take one row per cell rather than per member, so their window sizes scale with the
number of category combinations, not with the population.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from samplekit.functions.arithmetic import ceil_share, cast_wide
from samplekit.functions.sql import first_match, named_columns, total
from samplekit.operators.rows import collect_aggregates


def sample_size(population: int, target: int, fallback_rate: Fraction) -> int:
    """Return ``target``, or ``fallback_rate`` of a population below the target, rounded up."""
    if population >= target:
        return target
    return min(population, -(-population * fallback_rate // 1))


def sample_size_expr(population: str, target: int, fallback_rate: Fraction) -> str:
    """Return :func:`sample_size` as a SQL expression over a column of population sizes."""
    fallback = f"least({population}, {ceil_share(population, fallback_rate)})"
    return f"if({population} >= {target}, {target}, {fallback})"


def largest_remainder(
    cells_df: DataFrame,
    *,
    weight: str,
    slots: str | int,
    tie_break: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Allocate ``slots`` across each group's cells in proportion to a positive ``weight``.

    Adds ``floor_quota``, the exact share rounded down, and ``quota``, which gives one extra slot to
    the cells with the largest remainders until none are left (Hamilton's method). Remainders are
    compared as integers, so ``tie_break`` applies only to exact ties.
    """
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    numerator = f"{cast_wide(str(slots))} * {weight}"
    remainder_rank = f"row_number() OVER ({partition_clause} ORDER BY _remainder DESC, {', '.join(tie_break)})"
    remaining_slots = f"{slots} - sum(floor_quota) OVER ({partition_clause})"
    return (
        cells_df.selectExpr("*", f"sum({weight}) OVER ({partition_clause}) AS _weights")
        .select(
            "*",
            *named_columns(
                floor_quota=f"{numerator} DIV _weights",
                _remainder=f"{numerator} % _weights",
            ),
        )
        .selectExpr(
            "*", f"floor_quota + int({remainder_rank} <= {remaining_slots}) AS quota"
        )
        .drop("_weights", "_remainder")
    )


def capped_largest_remainder(
    cells_df: DataFrame,
    *,
    weight: str,
    capacity: str,
    slots: int,
    tie_break: Sequence[str],
) -> DataFrame:
    """Allocate ``slots`` by weight, capping each cell at its ``capacity``.

    Cells whose share reaches their capacity are capped, and the remaining slots are reallocated
    until no more cells reach their cap. Adds ``quota`` and ``closed_in_round``. ``cells_df`` is
    read once per iteration, so it should be materialised.
    """
    cap_conditions: dict[int, str] = {}
    remaining_slots = slots
    remaining_weight = collect_aggregates(cells_df, weight=total(weight))["weight"]
    while remaining_weight:
        is_uncapped = f"({first_match(cap_conditions)}) IS NULL"
        reaches_cap = f"{cast_wide(weight)} * {remaining_slots} >= {cast_wide(capacity)} * {remaining_weight}"
        newly_capped_df = cells_df.filter(f"{is_uncapped} AND {reaches_cap}")
        capped_totals = collect_aggregates(
            newly_capped_df, weight=total(weight), capacity=total(capacity)
        )
        if not capped_totals["weight"]:
            break
        cap_conditions[len(cap_conditions) + 1] = reaches_cap
        remaining_slots -= capped_totals["capacity"]
        remaining_weight -= capped_totals["weight"]

    cells_df = cells_df.selectExpr(
        "*", f"int({first_match(cap_conditions)}) AS closed_in_round"
    )
    capped_df = cells_df.filter("closed_in_round IS NOT NULL").selectExpr(
        "*", f"{capacity} AS quota"
    )
    uncapped_df = largest_remainder(
        cells_df.filter("closed_in_round IS NULL"),
        weight=weight,
        slots=remaining_slots,
        tie_break=tie_break,
    )
    return capped_df.unionByName(uncapped_df.drop("floor_quota"))
