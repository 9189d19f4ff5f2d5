"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from samplekit import limits
from samplekit.functions.arithmetic import ceil_div
from samplekit.functions.sql import named_columns, total
from samplekit.operators.rows import collect_aggregates
from samplekit.sources.scratch import materialise

# Any key outside the most frequent 10,000 has under 0.01% of the rows and is joined without salting.
MAX_SKEWED_KEYS = 10_000

# Per-row size budget, so tables with unusually wide rows reach the broadcast limit sooner.
_BYTES_PER_ROW = 200

_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    max_table_rows: int | None = None,
    null_safe: bool = False,
    costly_rows: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per join key.

    A lookup table within the broadcast limit is broadcast. Otherwise both sides are shuffled, and
    skewed keys are salted with the hash of ``spread_by``. The table's size is measured unless the
    upper bound ``max_table_rows`` is within the limit. Detecting skewed keys takes an extra pass
    over ``df``; set ``costly_rows`` to materialise it instead of recomputing it.
    With ``null_safe``, null keys match each other.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"a lookup is one of {_LOOKUP_JOIN_TYPES}, not {how!r}")
    join = null_safe_join if null_safe else DataFrame.join
    broadcast_limit = limits.get_broadcast_rows(df.sparkSession)
    can_broadcast = max_table_rows is not None and max_table_rows <= broadcast_limit
    if not can_broadcast:
        lookup_df = materialise(lookup_df)
        size = collect_aggregates(
            lookup_df, rows="count(*)", bytes=total("octet_length(string(struct(*)))")
        )
        can_broadcast = (
            size["rows"] <= broadcast_limit
            and size["bytes"] <= broadcast_limit * _BYTES_PER_ROW
        )
    if can_broadcast:
        return join(df, broadcast(lookup_df), list(on), how)

    if costly_rows:
        df = materialise(df)
    key_hash = (
        "xxhash64(" + ", ".join(f"string({column})" for column in on) + ") AS _key_hash"
    )
    skewed_keys = broadcast(_get_skewed_key_shards(df.selectExpr(key_hash)))

    def add_shard_column(side_df: DataFrame, shard_expr: str) -> DataFrame:
        side_df = side_df.selectExpr("*", key_hash).join(
            skewed_keys, "_key_hash", "left"
        )
        return side_df.selectExpr("*", f"{shard_expr} AS _shard").drop(
            "_key_hash", "_shards"
        )

    salted_df = add_shard_column(
        df, f"pmod(xxhash64({spread_by}), coalesce(_shards, 1))"
    )
    replicated_df = add_shard_column(
        lookup_df, "explode(sequence(0L, coalesce(_shards, 1) - 1))"
    )
    return join(salted_df, replicated_df, [*on, "_shard"], how).drop("_shard")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns from the left side."""
    right_aliases = {column: f"_right_{column}" for column in on}
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(*right_aliases.values())


def _get_skewed_key_shards(key_hashes: DataFrame) -> DataFrame:
    shard_size = limits.get_rows_per_shard(key_hashes.sparkSession)
    shard_counts = key_hashes.groupBy("_key_hash").agg(
        *named_columns(_shards=ceil_div("count(*)", shard_size))
    )
    return materialise(
        shard_counts.filter("_shards > 1")
        .orderBy(desc("_shards"))
        .limit(MAX_SKEWED_KEYS)
    )
