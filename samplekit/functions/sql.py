"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | int | float | date | None

# The dollar sign is escaped because Spark substitutes ${...} before it parses an expression.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL expression"`` arguments."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def literal(value: Value) -> str:
    """Format a Python value as a safely quoted SQL literal."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_STRING_ESCAPES)}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case float():
            return f"{float(value)!r}D"
        case int():
            return str(value)
    raise TypeError(f"no SQL literal for a value of type {type(value).__name__}")


def is_in(column: str, values: Iterable[Value]) -> str:
    """Build an ``IN`` predicate; a ``None`` in ``values`` matches null."""
    values = list(values)
    literals = ", ".join(literal(value) for value in values if value is not None)
    predicate = f"{column} IN ({literals})" if literals else "false"
    return f"({predicate} OR {column} IS NULL)" if None in values else f"({predicate})"


def first_match(conditions: Mapping[Value, str], otherwise: Value = None) -> str:
    """Build a ``CASE`` expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {predicate} THEN {literal(label)}"
        for label, predicate in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {literal(otherwise)} END"
        if branches
        else literal(otherwise)
    )


def all_matches(conditions: Mapping[str, str]) -> str:
    """Build an array of all labels whose condition is true."""
    labels = ", ".join(
        f"if({predicate}, {literal(label)}, NULL)"
        for label, predicate in conditions.items()
    )
    return f"array_compact(array({labels}))"


def total(value: str, where: str | None = None) -> str:
    """Build an optionally filtered sum that returns 0 when there are no non-null values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({value}){filter_clause}, 0)"


def explode_records(records: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator for ``select`` that emits one row per record of named expressions."""
    structs = (
        "struct("
        + ", ".join(f"{sql} AS `{name}`" for name, sql in record.items())
        + ")"
        for record in records
    )
    return expr(f"inline(array({', '.join(structs)}))")


def unpivot_columns(
    columns: Iterable[str], name: str = "dimension", value: str = "value"
) -> Column:
    """Build a generator for ``select`` that unpivots to (name, value) rows, including nulls."""
    return explode_records(
        {name: literal(column), value: f"`{column}`"} for column in columns
    )
