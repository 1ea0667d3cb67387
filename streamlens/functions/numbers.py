"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, pmod, when

Operand = Column | str | int
"""A column, a column name or an integer literal."""


def to_column(value: Operand) -> Column:
    """Convert ``value`` to a column, treating strings as column names."""
    return col(value) if isinstance(value, str) else lit(value)


def div(dividend: Operand, divisor: Operand) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", to_column(dividend), to_column(divisor))


def floor_div(dividend: Operand, divisor: Operand) -> Column:
    """Divide integers, rounding toward negative infinity. The divisor must be positive."""
    return div(dividend, divisor) - (to_column(dividend) % to_column(divisor) < 0).cast(
        "long"
    )


def ceil_div(dividend: Operand, divisor: Operand) -> Column:
    """Divide integers, rounding toward positive infinity. The divisor must be positive."""
    return div(dividend, divisor) + (to_column(dividend) % to_column(divisor) > 0).cast(
        "long"
    )


def floor_to_multiple(value: Operand, step: Operand) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return to_column(value) - pmod(to_column(value), to_column(step))


def to_decimal(value: Operand, precision: int = 38) -> Column:
    """Cast an integer to a decimal, for sums and products that may overflow 64 bits."""
    return to_column(value).cast(f"decimal({precision},0)")


def truncated_mean(value: Operand) -> Column:
    """Aggregate integers to their exact mean, truncated toward zero; null if there are no values."""
    return div(F.sum(to_decimal(value)), count(to_column(value)))


def truncated_rate(delta: Operand, elapsed_ms: Operand) -> Column:
    """Compute the per-second rate of change, truncated toward zero."""
    return div(to_decimal(delta, 19) * 1000, elapsed_ms)


def counter_rate(delta: Column, elapsed_ms: Column) -> Column:
    """Compute a counter's per-second rate; null if the counter decreased (a reset) or no time elapsed."""
    return when((delta >= 0) & (elapsed_ms > 0), delta * 1000.0 / elapsed_ms)
