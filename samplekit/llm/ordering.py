"""Running aggregates over a global sort order, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from samplekit.sources.scratch import materialise

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition id as ``part``.

    Spark reads the input twice to sample the range boundaries, which may differ between runs. The
    result is materialised so that every consumer and retried task sees the same partitions.
    """
    return materialise(
        df.repartitionByRange(*order_by).withColumn("part", spark_partition_id())
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], /, **exprs: str
) -> DataFrame:
    """For each ``name=expr``, add its exclusive prefix sum and its grand total as ``name_total``.

    Each range partition is summed independently. Only the totals, one row per partition, go through
    a single task, and are broadcast back as offsets. Tied rows are accumulated one at a time.
    """
    partitioned = range_partition(df, order_by)
    totals = partitioned.groupBy("part").agg(
        *(F.expr(f"sum({expr})").alias(name) for name, expr in exprs.items())
    )
    offsets = totals.selectExpr(
        "part",
        *(f"sum({name}) OVER (ORDER BY part) - {name} AS {name}" for name in exprs),
        *(f"sum({name}) OVER () AS {name}_total" for name in exprs),
    )
    window = f"OVER (PARTITION BY part ORDER BY {', '.join(order_by)} {PRECEDING_ROWS_FRAME})"
    prefix_sums = {
        name: F.expr(f"{name} + coalesce(sum({expr}) {window}, 0)")
        for name, expr in exprs.items()
    }
    return (
        partitioned.join(broadcast(offsets), "part")
        .withColumns(prefix_sums)
        .drop("part")
    )
