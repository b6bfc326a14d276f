"""Exact arithmetic on counts and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TOTAL_TYPE = DecimalType(20, 2)


def divide_truncating(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero, without using floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_money(amounts: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return sum_or_zero(amounts).cast(MONEY_TOTAL_TYPE)
