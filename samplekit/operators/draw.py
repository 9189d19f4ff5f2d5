"""Exact-size sampling without replacement.

A sample is the first rows in a random sampling order. Sorting each stratum to find them would
shuffle the whole population and send the largest stratum to one task. Sampling positions are
uniform, so a row's position times its stratum size approximates its rank. Rows are bucketed into
slices by that estimate, and the row count of each slice gives the exact slice offsets.
Only slices with an offset below the quota are shuffled and sorted, each independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from samplekit import limits
from samplekit.functions.lottery import SamplingOrder
from samplekit.functions.sql import named_columns
from samplekit.operators.joins import lookup_join

# Rows with an estimated rank beyond this go to one overflow slice. It is counted like the others and
# sampled only if they cannot fill the quota, which affects fewer than one in 100 million strata.
_OVERSAMPLED_QUOTA_EXPR = "(quota + 6 * sqrt(quota) + 20)"


def draw_per_stratum(
    population: DataFrame,
    quotas: DataFrame,
    by: Sequence[str],
    lottery: SamplingOrder,
    *,
    max_drawn: int | None = None,
) -> DataFrame:
    """Sample ``quota`` rows from each stratum, or all rows if the stratum has fewer.

    ``quotas`` has one row per stratum with the ``by`` columns, ``quota`` and the stratum size
    ``stratum_n``. Sampled rows get its other columns and ``draw_no``, their rank in the stratum's
    sampling order. ``population`` is read twice, so it should be materialised. Pass ``max_drawn``,
    an upper bound on the sum of the quotas, to avoid counting the lookup tables.
    """
    quotas = quotas.filter("quota > 0").drop(*(set(population.columns) - set(by)))
    candidates = lookup_join(
        population, quotas, by, spread_by=lottery.key, max_table_rows=max_drawn
    )
    return _select_within_quota(candidates, by, lottery, max_drawn)


def draw_simple_sample(
    population: DataFrame, population_size: int, n: int, lottery: SamplingOrder
) -> DataFrame:
    """Draw a simple random sample of ``n`` out of ``population_size`` rows, ranked in ``draw_no``."""
    candidates = population.selectExpr(
        "*", f"{n}L AS quota", f"{population_size}L AS stratum_n"
    )
    return _select_within_quota(candidates, (), lottery, n).drop("quota", "stratum_n")


def _select_within_quota(
    candidates: DataFrame,
    by: Sequence[str],
    lottery: SamplingOrder,
    max_drawn: int | None,
) -> DataFrame:
    slice_size = limits.get_rows_per_shard(candidates.sparkSession)
    approx_rank = f"{lottery.position} * stratum_n"
    overflow_slice = f"ceil({_OVERSAMPLED_QUOTA_EXPR} / {slice_size}) + 1"
    slice_expr = f"if({approx_rank} < {_OVERSAMPLED_QUOTA_EXPR}, floor({approx_rank} / {slice_size}), {overflow_slice})"
    candidates = candidates.selectExpr("*", f"{slice_expr} AS _slice")

    slice_key = [*by, "_slice"]
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    offset_expr = f"sum(_rows) OVER ({partition_clause} ORDER BY _slice) - _rows"
    selected_slices = (
        candidates.groupBy(*slice_key, "quota")
        .agg(*named_columns(_rows="count(*)"))
        .selectExpr(*slice_key, "quota", f"{offset_expr} AS _ahead")
        .filter("_ahead < quota")
        .drop("quota")
    )

    # Each selected slice contains at least one sampled row, so max_drawn also bounds the slice count.
    pruned_candidates = lookup_join(
        candidates,
        selected_slices,
        slice_key,
        spread_by=lottery.key,
        max_table_rows=max_drawn,
    )
    slice_window = (
        f"PARTITION BY {', '.join(slice_key)} ORDER BY {lottery.ticket}, {lottery.key}"
    )
    return (
        pruned_candidates.selectExpr(
            "*", f"_ahead + row_number() OVER ({slice_window}) AS draw_no"
        )
        .filter("draw_no <= quota")
        .drop("_slice", "_ahead")
    )
