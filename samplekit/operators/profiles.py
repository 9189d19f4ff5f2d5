"""Data profiling: single-scan categorical distributions, exclusion funnels and key uniqueness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from samplekit.functions.sql import (
    literal,
    named_columns,
    explode_records,
    unpivot_columns,
    total,
)
from samplekit.operators.copies import id_block, is_in_mask
from samplekit.sources.scratch import materialise_and_aggregate

# At 64 buckets per row, the duplicate-key bitmap has at most 500,000 (block, mask) rows.
_KEY_BUCKETS = 32_000_000
# A bitmap filter that matches a larger fraction of the rows is not worth its memory cost.
_MAX_CAUGHT = 0.5


def value_counts(
    rows: DataFrame,
    dimensions: Sequence[str],
    by: Sequence[str] = (),
    distinct: str | None = None,
) -> DataFrame:
    """Count rows, or their ``distinct`` keys, as ``n`` per group, ``dimension`` and ``value``.

    Null is counted as its own value. All dimensions must have the same data type.
    """
    id_cols = [*by, distinct] if distinct else by
    count_expr = f"count(DISTINCT {distinct})" if distinct else "count(*)"
    unpivoted = rows.select(*id_cols, unpivot_columns(dimensions))
    return unpivoted.groupBy(*by, "dimension", "value").agg(
        *named_columns(n=count_expr)
    )


def exclusion_funnel(rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Apply exclusion rules in order and return one row of counts per rule.

    ``n_failing`` counts all rows that fail the rule, ``n_removed`` those that fail it but no earlier
    rule, ``n_only`` those that fail only this rule and ``n_remaining`` those left after it.
    """
    rule_bits = [1 << index for index in range(len(rules))]
    failure_mask = " + ".join(
        f"if({predicate}, {bit}L, 0L)"
        for predicate, bit in zip(rules.values(), rule_bits)
    )
    mask_counts = (
        rows.selectExpr(f"{failure_mask} AS failed")
        .groupBy("failed")
        .agg(*named_columns(n="count(*)"))
    )

    steps, count_exprs = [], {}
    for step_no, (rule_name, bit) in enumerate(zip(rules, rule_bits), start=1):
        cumulative_mask = f"(failed & {2 * bit - 1})"
        conditions = {
            "n_failing": f"(failed & {bit}) > 0",
            "n_removed": f"{cumulative_mask} = {bit}",
            "n_only": f"failed = {bit}",
            "n_remaining": f"{cumulative_mask} = 0",
        }
        count_exprs.update(
            {
                f"{name}_{step_no}": total("n", condition)
                for name, condition in conditions.items()
            }
        )
        step = {"step_no": literal(step_no), "rule_name": literal(rule_name)}
        steps.append(step | {name: f"{name}_{step_no}" for name in conditions})
    return mask_counts.agg(*named_columns(**count_exprs)).select(explode_records(steps))


def key_uniqueness(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Check whether ``key`` uniquely identifies the rows and return a one-row summary.

    A duplicate key is conflicting if its rows are not all identical. Rows with a null in the key
    are counted separately.

    Only duplicate candidates are shuffled and compared. Finding them takes an extra pass over the
    key columns, so ``rows`` should be cheap to recompute, ideally a plain scan.
    """
    candidates, n_rows, n_null_key = _filter_duplicate_candidates(rows, key)
    key_counts = (
        candidates.groupBy(*rows.columns)
        .agg(*named_columns(copies="count(*)"))
        .groupBy(*key)
        .agg(*named_columns(copies="sum(copies)", variants="count(*)"))
    )
    metrics = named_columns(
        n_rows=f"{n_rows}L",
        n_null_key=f"{n_null_key}L",
        n_keys=f"{n_rows - n_null_key}L - {total('copies - 1')}",
        n_repeated_keys="count_if(copies > 1)",
        n_conflicting_keys="count_if(variants > 1)",
    )
    return key_counts.agg(*metrics).selectExpr("*", "n_rows = n_keys AS passed")


def _filter_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, int, int]:
    """Return rows whose key may be duplicated, the total row count and the null-key row count.

    Key hashes that occur more than once are stored in a bounded bitmap, similar to a Bloom filter.
    A false positive shuffles an extra row but never changes a count.
    """
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in key)
    key_hash = f"xxhash64({', '.join(key)})"
    hash_counts = (
        rows.groupBy(*named_columns(key_hash=f"if({has_key}, {key_hash}, NULL)"))
        .agg(*named_columns(copies="count(*)"))
        .selectExpr(
            "*", f"if(copies > 1, pmod(key_hash, {_KEY_BUCKETS}), NULL) AS bucket"
        )
    )
    block_aggs = named_columns(
        _mask="bit_or(1L << int(bucket & 63))",
        n_rows="sum(copies)",
        n_null_key=total("copies", "key_hash IS NULL"),
    )
    bitmap, stats = materialise_and_aggregate(
        hash_counts.groupBy(*named_columns(_block=id_block("bucket"))).agg(*block_aggs),
        n_rows=total("n_rows"),
        n_null_key=total("n_null_key"),
        n_repeated=total("n_rows", "_block IS NOT NULL"),
        fill=f"{total('bit_count(_mask)')} / {_KEY_BUCKETS}",
    )

    candidates = rows.filter(has_key)
    if not stats["n_repeated"]:
        candidates = candidates.limit(0)
    elif stats["n_repeated"] / stats["n_rows"] + stats["fill"] <= _MAX_CAUGHT:
        bucket = f"pmod({key_hash}, {_KEY_BUCKETS})"
        matches_bitmap = expr(
            f"{id_block(bucket)} = _block AND {is_in_mask(bucket, '_mask')}"
        )
        candidates = candidates.join(broadcast(bitmap), matches_bitmap, "left_semi")
    return candidates, stats["n_rows"], stats["n_null_key"]
