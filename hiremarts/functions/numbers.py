"""Exact integer arithmetic and sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def divide_truncate(value: ColumnOrName, divisor: int) -> Column:
    """Divide and truncate toward zero, without converting to floating point."""
    return F.call_function("div", as_column(value), F.lit(divisor))


def divide_ceil(value: ColumnOrName, divisor: int) -> Column:
    """Divide a non-negative integer and round up."""
    return divide_truncate(as_column(value) + (divisor - 1), divisor)


def divide_round(value: ColumnOrName, divisor: int) -> Column:
    """Divide and round to the nearest integer, with ties away from zero."""
    value = as_column(value)
    half = divisor // 2
    return divide_truncate(value + F.when(value < 0, -half).otherwise(half), divisor)


def clamp_at_zero(value: ColumnOrName) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(as_column(value), F.lit(0))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))
