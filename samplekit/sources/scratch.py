"""Shared checkpoint directory for intermediate results."""

import tempfile
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from samplekit.errors import SampleKitError
from samplekit.operators.rows import collect_aggregates

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    context = spark.sparkContext
    if current_dir := context.getCheckpointDir():
        return current_dir
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not configured_dir and not context.master.startswith("local"):
        raise SampleKitError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="samplekit-"))
    return context.getCheckpointDir()


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_and_aggregate(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with aggregates computed from the checkpoint.

    An ``Observation`` would save a job, but in Spark 4.1 it leaves the session unserialisable,
    which prevents MLlib's logistic regression models from being sent to the executors.
    """
    checkpointed_df = materialise(rows)
    return checkpointed_df, collect_aggregates(checkpointed_df, **aggregates)


def materialise_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its row count."""
    checkpointed_df = materialise(rows)
    return checkpointed_df, checkpointed_df.count()
