"""Exact deduplication that avoids shuffling unique rows.

``distinct()`` hashes and shuffles every row to remove perhaps 1% of them. This module instead scans
only the ids to find candidate duplicates, stores them in a fixed-size bitmap filter, and applies
``distinct()`` only to matching rows. A false positive costs one extra shuffled row and never
changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from samplekit import limits
from samplekit.functions.sql import named_columns, total
from samplekit.sources.scratch import materialise_and_aggregate

_IDS_PER_BLOCK = 64
# Above this fill ratio, the filter matches too many rows to justify the extra scan.
_MAX_FILL = 0.5
# At a 1% duplicate rate, about this much Parquet input fills one filter slot to _MAX_FILL.
_INPUT_BYTES_PER_SLOT = 2**15


def id_block(id_col: str) -> str:
    """Return a SQL expression for an id's block index, with 64 consecutive ids per block."""
    return f"({id_col} >> 6)"


def is_in_mask(id_col: str, mask: str) -> str:
    """Return a SQL predicate testing an id's bit in its block's bitmask; false for a null mask."""
    return f"(coalesce({mask} & {_id_bit(id_col)}, 0) <> 0)"


def id_masks(rows: DataFrame, id_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate integer ids into two bitmasks per group and ``block``.

    ``seen`` marks the ids present. ``repeated`` marks all duplicate ids, with possible false
    positives. Sequential ids are compressed up to 64-fold before the shuffle.
    """
    bit = _id_bit(id_col)
    aggs = named_columns(
        n="count(*)", seen=f"bit_or({bit})", even=f"bit_or({bit}) ^ bit_xor({bit})"
    )
    # If one extra row per even-count id accounts for all rows, no other id is duplicated.
    repeated_expr = "if(n = bit_count(seen) + bit_count(even), even, seen)"
    return (
        rows.groupBy(*group_cols, *named_columns(block=id_block(id_col)))
        .agg(*aggs)
        .selectExpr(*group_cols, "block", "seen", f"{repeated_expr} AS repeated")
    )


def deduplicate_by_id(
    rows: DataFrame, id_col: str, masks_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate rows, assuming that rows with the same non-null ``id_col`` are identical.

    ``rows`` is read up to three times, so it should be little more than a scan. Pass precomputed
    :func:`id_masks` as ``masks_df`` if available. Otherwise, an input large enough to saturate the
    filter skips the id scan and falls back to ``distinct()``.
    """
    input_bytes = _estimate_size_bytes(rows)
    n_slots = limits.get_dedup_filter_rows(rows.sparkSession)
    is_too_large = masks_df is None and input_bytes > n_slots * _INPUT_BYTES_PER_SLOT
    if is_too_large or input_bytes < limits.get_dedup_filter_min_bytes(
        rows.sparkSession
    ):
        return rows.distinct()
    if masks_df is None:
        masks_df = id_masks(rows, id_col)
    bitmap_df, bitmap_stats = materialise_and_aggregate(
        masks_df.filter("repeated <> 0")
        .groupBy(*named_columns(_slot=f"pmod(block, {n_slots})"))
        .agg(*named_columns(_suspects="bit_or(repeated)")),
        suspects=total("bit_count(_suspects)"),
    )
    if not bitmap_stats["suspects"]:
        return rows
    if bitmap_stats["suspects"] > _MAX_FILL * n_slots * _IDS_PER_BLOCK:
        return rows.distinct()

    join_condition = expr(f"pmod({id_block(id_col)}, {n_slots}) = _slot")
    joined_df = rows.join(broadcast(bitmap_df), join_condition, "left")
    is_candidate = is_in_mask(id_col, "_suspects")
    unique_df = joined_df.filter(f"NOT {is_candidate}").drop(*bitmap_df.columns)
    return unique_df.unionByName(
        joined_df.filter(is_candidate).drop(*bitmap_df.columns).distinct()
    )


def _id_bit(id_col: str) -> str:
    return f"(1L << int({id_col} & 63))"


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the ``explain("cost")`` size estimate, which uses file sizes and triggers no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
