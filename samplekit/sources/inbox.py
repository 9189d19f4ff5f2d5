"""Ingest the provider's text files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession

from samplekit.functions.sql import named_columns
from samplekit.operators.joins import lookup_join
from samplekit.sources.scratch import materialise

_SPLIT = ["file_name", "split_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into the ``provider_lines`` schema.

    ``received_ts`` is the file's modification time. ``line_id`` is the line number plus a 62-bit hash
    of the file's name and content. IDs therefore increase within a file, differ between files and
    are stable across reads, and a file resent with different content gets new IDs. Files with
    identical timestamps have a deterministic but arbitrary order.

    Large files are read in multiple splits. Each split's line offset comes from cumulative line
    counts, so no file has to be processed by a single task.
    """
    lines = materialise(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "_metadata.file_modification_time AS received_ts",
            "monotonically_increasing_id() AS place",
            "value AS raw_line",
        )
    )
    offset_expr = (
        "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start) - n_lines"
    )
    split_offsets = (
        lines.groupBy(*_SPLIT)
        .agg(*named_columns(n_lines="count(*)", first_place="min(place)"))
        .selectExpr("*", f"{offset_expr} AS lines_ahead")
    )
    numbered_lines = lookup_join(
        lines, split_offsets, _SPLIT, spread_by="place"
    ).selectExpr("*", "lines_ahead + place - first_place + 1 AS line_no")
    checksum_expr = "sum(CAST(xxhash64(line_no, raw_line) AS DECIMAL(28, 0)))"
    base_id_aggs = named_columns(
        id_base=f"shiftrightunsigned(xxhash64(file_name, {checksum_expr}), 2)"
    )
    file_base_ids = numbered_lines.groupBy("file_name").agg(*base_id_aggs)
    return lookup_join(
        numbered_lines, file_base_ids, ["file_name"], spread_by="place"
    ).selectExpr("id_base + line_no AS line_id", "file_name", "received_ts", "raw_line")
