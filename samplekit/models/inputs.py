"""Numeric model inputs derived from a line's features, as named SQL expressions.

Usage spans many orders of magnitude, so it is log-scaled. Nulls are imputed as 0 and unknown
devices are treated as entry-level, so every line gets a prediction.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplekit.functions.arithmetic import log_scale
from samplekit.functions.sql import literal
from samplekit.plans.features import NUMERIC_FEATURES
from samplekit.sources.scratch import materialise

LOG_INCOME = "ln(annual_income)"
IS_TRAIN = "split_name = 'train'"
IS_TEST = "split_name = 'test'"

LOG_INPUTS = {name: log_scale(f"coalesce({name}, 0)") for name in NUMERIC_FEATURES}
DEVICE_INPUTS = {
    f"device_{device}": f"double(device_segment <=> {literal(device)})"
    for device in ("basic", "mid", "high", "flagship")
}

LINEAR_INPUTS = LOG_INPUTS | DEVICE_INPUTS
CURVED_INPUTS = LINEAR_INPUTS | {
    f"{name}_squared": f"{x} * {x}" for name, x in LOG_INPUTS.items()
}
CROSSED_INPUTS = CURVED_INPUTS | {
    f"{a}_times_{b}": f"{LOG_INPUTS[a]} * {LOG_INPUTS[b]}"
    for a, b in combinations(LOG_INPUTS, 2)
}

_MIN_PARTITIONS = 4
_ROWS_PER_PARTITION = 100_000


def with_feature_vector(df: DataFrame, inputs: Iterable[str]) -> DataFrame:
    """Assemble the input expressions into a ``features`` vector column for MLlib."""
    values = ", ".join(f"double({expr})" for expr in inputs)
    return df.withColumn("features", array_to_vector(F.expr(f"array({values})")))


def repartition_deterministically(
    df: DataFrame, n_rows: int, key: Sequence[str] = ("msisdn",)
) -> DataFrame:
    """Repartition and sort within partitions by a unique key, then materialise the result.

    MLlib draws random numbers row by row, so seeded training is only reproducible if partitioning
    and row order are deterministic.
    """
    n_partitions = _MIN_PARTITIONS + n_rows // _ROWS_PER_PARTITION
    return materialise(df.repartition(n_partitions, *key).sortWithinPartitions(*key))
