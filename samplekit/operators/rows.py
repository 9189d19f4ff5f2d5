"""Helpers to union, deduplicate, aggregate and collect rows."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame

from samplekit.errors import SampleKitError
from samplekit.functions.sql import named_columns

MAX_SUMMARY_ROWS = 200_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ascending ``order_by`` expressions, nulls last.

    Uses an aggregate instead of a window so that skewed keys are partially aggregated before the shuffle.
    """
    non_key_cols = [column for column in rows.columns if column not in key]
    sort_exprs = [f"({expr}) IS NULL, {expr}" for expr in order_by]
    payload_cols = [column for column in non_key_cols if column not in order_by]
    first_row_agg = named_columns(
        _first=f"min(struct({', '.join(sort_exprs + payload_cols)}))"
    )
    return (
        rows.groupBy(*key)
        .agg(*first_row_agg)
        .selectExpr(*key, *(f"_first.{name}" for name in non_key_cols))
    )


def most_frequent(value: str, count: str) -> str:
    """Build an aggregate over value counts for the non-null mode, breaking ties by smallest value."""
    return (
        f"min_by({value}, struct(-{count}, {value})) FILTER (WHERE {value} IS NOT NULL)"
    )


def collect_aggregates(rows: DataFrame, /, **aggregates: str) -> dict[str, Any]:
    """Compute aggregates over all rows and return them as Python values."""
    return rows.agg(*named_columns(**aggregates)).collect()[0].asDict()


def collect_summary(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect an aggregate with one row per category (e.g. wave, month or quota cell) to the driver.

    Raises ``SampleKitError`` instead of truncating if it has more than ``MAX_SUMMARY_ROWS`` rows.
    """
    rows = summary.limit(MAX_SUMMARY_ROWS + 1).collect()
    if len(rows) > MAX_SUMMARY_ROWS:
        raise SampleKitError(f"over {MAX_SUMMARY_ROWS} categories in {summary.columns}")
    return [row.asDict() for row in rows]


def categories(rows: DataFrame, expression: str) -> list[Any]:
    """Return the distinct values of a categorical expression in ascending order, null last."""
    distinct_rows = collect_summary(
        rows.selectExpr(f"{expression} AS category").distinct()
    )
    return sorted(
        (row["category"] for row in distinct_rows),
        key=lambda value: (value is None, value),
    )


def category_counts(rows: DataFrame, column: str) -> dict[Any, int]:
    """Return the row count for each value of a categorical column."""
    return {
        row[column]: row["count"]
        for row in collect_summary(rows.groupBy(column).count())
    }
