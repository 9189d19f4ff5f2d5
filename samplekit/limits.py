"""Size thresholds for broadcasting, sharding and batching, read from the Spark session config."""

from pyspark.sql import SparkSession

BROADCAST_ROWS = "spark.samplekit.broadcastRows"
ROWS_PER_SHARD = "spark.samplekit.rowsPerShard"
DEDUP_FILTER_ROWS = "spark.samplekit.sieveRows"
DEDUP_FILTER_MIN_BYTES = "spark.samplekit.sieveFromBytes"
BYTES_PER_BATCH = "spark.samplekit.bytesPerBatch"


def get_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS, "500000"))


def get_rows_per_shard(spark: SparkSession) -> int:
    """Return the row count above which a single key or stratum is sharded across tasks."""
    return int(spark.conf.get(ROWS_PER_SHARD, "50000"))


def get_dedup_filter_rows(spark: SparkSession) -> int:
    """Return the maximum row count of the broadcast duplicate-id filter (two numbers per row)."""
    return int(spark.conf.get(DEDUP_FILTER_ROWS, "2000000"))


def get_dedup_filter_min_bytes(spark: SparkSession) -> int:
    """Return the minimum input size that justifies finding duplicate ids before deduplicating."""
    return int(spark.conf.get(DEDUP_FILTER_MIN_BYTES, str(16 * 2**20)))


def get_bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of source bytes a stream reads before checkpointing."""
    return int(spark.conf.get(BYTES_PER_BATCH, str(64 * 2**30)))
