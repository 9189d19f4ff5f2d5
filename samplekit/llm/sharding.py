"""Split documents into contiguous, size-balanced shards using a global prefix sum of bytes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from samplekit.functions.sql import named_columns
from samplekit.llm.corpus import with_row_key, texts
from samplekit.llm.ordering import with_prefix_sums
from samplekit.operators.joins import lookup_join, null_safe_join
from samplekit.sources.scratch import materialise

RECORD_OVERHEAD = 16


def assign_shards(
    docs: DataFrame, n_shards: int, *, overhead: int = RECORD_OVERHEAD
) -> DataFrame:
    """Return each row's ``size``, ``text_crc32``, ``shard`` and consecutive ``slot`` in the shard.

    Documents are ordered by ``doc_id`` and sized as their UTF-8 bytes plus ``overhead``, and the
    total is split into equal byte ranges. Each document is assigned to the range containing its
    midpoint, so a shard deviates from the mean size by at most the largest document. Texts are read
    once and never shuffled.

    Null text is treated as empty and null ids sort first. Duplicate rows and identical texts each
    get their own slot, so a large group of duplicates cannot skew the shards. A document larger
    than a shard is not split and may leave an adjacent shard empty. Other columns are ignored, and
    empty input produces empty output.
    """
    if n_shards < 1 or overhead < 1:
        raise ValueError("n_shards and overhead must be positive")
    doc_sizes = texts(docs).selectExpr(
        "doc_id",
        f"bigint(octet_length(text)) + {overhead:d} AS size",
        "crc32(text) AS text_crc32",
    )
    with_offsets = with_prefix_sums(
        materialise(doc_sizes), doc_sizes.columns, start="size", position="1"
    )
    shard_expr = f"int(CAST(2 * start + size AS DECIMAL(20)) * {n_shards:d} DIV (2 * start_total))"
    sharded = with_offsets.withColumn("shard", expr(shard_expr))
    shard_starts = sharded.groupBy("shard").agg(
        *named_columns(first_position="min(position)")
    )
    sharded = lookup_join(
        sharded, shard_starts, ["shard"], spread_by="position", max_table_rows=n_shards
    )
    return sharded.selectExpr(
        *doc_sizes.columns, "shard", "position - first_position AS slot"
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write documents to a new directory in id order, one Parquet file per ``shard=N/`` partition.

    Rows with the same id go to the same shard. An input column named ``shard`` is replaced.
    """
    assignments = (
        assign_shards(docs, n_shards)
        .groupBy("doc_id")
        .agg(*named_columns(shard="min(shard)"))
    )
    sharded = null_safe_join(
        with_row_key(docs.drop("shard")), assignments, ["doc_id"]
    ).select("row.*", "shard")
    ordered = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "doc_id"
    )
    ordered.write.partitionBy("shard").parquet(path)
