"""Arithmetic expressions that avoid floating-point rounding errors."""

from fractions import Fraction


def cast_wide(value: str) -> str:
    """Cast an integer to a decimal wide enough to hold the product of two row counts."""
    return f"CAST({value} AS DECIMAL(38, 0))"


def ceil_div(numerator: str, denominator: str | int) -> str:
    """Compute the exact ceiling division of two non-negative integers."""
    return f"((({numerator}) + ({denominator}) - 1) DIV ({denominator}))"


def ceil_share(count: str, fraction: Fraction) -> str:
    """Compute ``ceil(count * fraction)``, which is also the nearest rank of a quantile."""
    return ceil_div(f"({count}) * {fraction.numerator}", fraction.denominator)


def rounded_percent(numerator: str, denominator: str) -> str:
    """Compute a percentage, rounding the exact quotient half up to two decimal places."""
    return f"(((20000 * {numerator} + {denominator}) DIV (2 * {denominator})) / 100)"


def is_under_percent(numerator: str, denominator: str, threshold_pct: int) -> str:
    """Check whether numerator / denominator is strictly below a percentage threshold."""
    return f"(100 * ({numerator}) < {threshold_pct} * ({denominator}))"


def log_scale(value: str) -> str:
    """Compute ln(1 + value), clipping negative values to 0 and preserving nulls."""
    return f"log1p(if({value} < 0, 0, {value}))"
