"""Exact ranks and quantiles of groups that are too large to sort in one task.

Rows are first counted per distinct value, and the values are bucketed into narrow log-scale bands.
A running sum of band totals gives each band's offset, so each band can be sorted independently.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from samplekit.functions.arithmetic import ceil_share
from samplekit.functions.sql import literal, named_columns
from samplekit.operators.rows import collect_aggregates

# The values in a band differ by under 0.025%, and all 64-bit integers fit in 360,000 bands.
_BANDS_PER_LOG_UNIT = 4096

MEDIAN = Fraction(1, 2)


def rank_values(
    df: DataFrame, value_col: str, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return one row of rank statistics per group and distinct non-null value.

    ``n_equal`` counts the rows with the value, ``n_below`` those with a smaller value and ``n`` the
    whole group. Each row counts as ``weight`` rows. Null group keys form their own group.
    """
    band_expr = f"floor(signum({value_col}) * log1p(abs(double({value_col}))) * {_BANDS_PER_LOG_UNIT})"
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*by, value_col)
        .agg(*named_columns(n_equal=f"sum({weight})"))
        .selectExpr("*", f"{band_expr} AS _band")
    )
    band_key = [*by, "_band"]
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    band_offsets = (
        value_counts.groupBy(*band_key)
        .agg(*named_columns(_rows="sum(n_equal)"))
        .selectExpr(
            *band_key,
            f"sum(_rows) OVER ({partition_clause} ORDER BY _band) - _rows AS _ahead",
            f"sum(_rows) OVER ({partition_clause}) AS n",
        )
    )
    # Union each band's offset and group total in as a row that sorts first, avoiding a join's shuffles.
    running_window = (
        f"OVER (PARTITION BY {', '.join(band_key)} ORDER BY {value_col} NULLS FIRST)"
    )
    return (
        value_counts.unionByName(band_offsets, allowMissingColumns=True)
        .selectExpr(
            *by,
            value_col,
            "n_equal",
            f"max(_ahead) {running_window} + sum(n_equal) {running_window} - n_equal AS n_below",
            f"max(n) {running_window} AS n",
        )
        .filter("n_equal IS NOT NULL")
    )


def value_at_rank(value_col: str, rank: str) -> str:
    """Build an aggregate over :func:`rank_values` for the value at a 1-based ascending rank."""
    return f"min({value_col}) FILTER (WHERE n_below + n_equal >= {rank})"


def quantile(value_col: str, probability: Fraction) -> str:
    """Build an aggregate over :func:`rank_values` for the nearest-rank quantile (no interpolation)."""
    return value_at_rank(value_col, ceil_share("n", probability))


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, Fraction],
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Return one row per group, with a column for each named quantile."""
    quantile_cols = named_columns(
        **{name: quantile(value_col, p) for name, p in probabilities.items()}
    )
    return rank_values(df, value_col, by, weight).groupBy(*by).agg(*quantile_cols)


def quantile_cuts(value_col: str, n_buckets: int) -> str:
    """Build an aggregate over :func:`rank_values` for the array of equal-frequency cut points."""
    cuts = (quantile(value_col, Fraction(i, n_buckets)) for i in range(1, n_buckets))
    return f"array({', '.join(cuts)})"


def cut_points(df: DataFrame, value_col: str, n_buckets: int) -> list[float]:
    """Return the cut points of equal-frequency buckets, or an empty list if there are no values."""
    cuts = collect_aggregates(
        rank_values(df, value_col), cuts=quantile_cuts(value_col, n_buckets)
    )["cuts"]
    return [cut for cut in cuts if cut is not None]


def approx_cut_points(df: DataFrame, value_col: str, n_buckets: int) -> list[float]:
    """Approximate :func:`cut_points` in one pass without a shuffle; rank error is up to 0.01%."""
    probabilities = ", ".join(literal(i / n_buckets) for i in range(1, n_buckets))
    return (
        collect_aggregates(
            df, cuts=f"percentile_approx({value_col}, array({probabilities}), 10000)"
        )["cuts"]
        or []
    )


def bucket_index(value_col: str, cuts: Sequence[float]) -> str:
    """Build the 0-based bucket index expression: the number of cut points strictly below the value."""
    return (
        "("
        + " + ".join(["0", *(f"int({value_col} > {literal(cut)})" for cut in cuts)])
        + ")"
    )
