"""Raking (iterative proportional fitting) of weights to known totals.

Respondents with the same margin values always get the same weight, so Spark counts the population
once per cell (combination of margin values) and the iterations run on those counts on the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from samplekit.functions.sql import named_columns
from samplekit.operators.joins import lookup_join
from samplekit.operators.rows import collect_summary


@dataclass(frozen=True)
class RakingResult:
    """Respondents with their ``weight``, plus the iteration count and convergence status."""

    respondents: DataFrame
    iterations: int
    converged: bool


def rake(
    population: DataFrame,
    margins: Sequence[str],
    *,
    responded: str,
    key: str,
    tolerance: float = 1e-6,
    max_iterations: int = 100,
) -> RakingResult:
    """Weight the rows matching ``responded`` so that they sum to the population's marginal totals.

    Margins must be non-null string columns. Rows with a value that no respondent has cannot be
    represented and are excluded from the totals. ``population`` is read twice.
    """
    counts = named_columns(members="count(*)", respondents=f"count_if({responded})")
    cells = pd.DataFrame(
        collect_summary(population.groupBy(*margins).agg(*counts)),
        columns=[*margins, "members", "respondents"],
    ).sort_values(list(margins))
    respondent_cells = cells[cells["respondents"] > 0]
    cells = cells[
        cells[list(margins)].isin(respondent_cells.to_dict("list")).all(axis=1)
    ]

    def sum_by_margin(values: pd.Series, margin: str) -> pd.Series:
        return values.astype(float).groupby(cells[margin]).transform("sum")

    targets = {margin: sum_by_margin(cells["members"], margin) for margin in margins}
    weights = pd.Series(1.0, index=cells.index)

    def get_ratio_to_target(margin: str) -> pd.Series:
        return sum_by_margin(weights * cells["respondents"], margin) / targets[margin]

    iterations, converged = 0, False
    while not converged and iterations < max_iterations:
        for margin in margins:
            weights = (weights / get_ratio_to_target(margin)).where(
                cells["respondents"] > 0, 0.0
            )
        iterations += 1
        converged = all(
            ((get_ratio_to_target(margin) - 1).abs() <= tolerance).all()
            for margin in margins
        )

    margin_arrays = {margin: pa.array(cells[margin], pa.string()) for margin in margins}
    weights_df = population.sparkSession.createDataFrame(
        pa.table({**margin_arrays, "weight": weights})
    )
    respondents = lookup_join(
        population.where(responded),
        weights_df,
        margins,
        spread_by=key,
        max_table_rows=len(cells),
    )
    return RakingResult(respondents, iterations, converged)
