"""Ratios and threshold tests on counts."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def to_decimal(count: Column) -> Column:
    """Cast a count to decimal, so that multiplying two counts cannot overflow or lose precision."""
    return count.cast("decimal(19,0)")


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return ``safe_ratio`` rounded half up. Decimal division keeps ties such as 1/32 exact."""
    quotient = F.round(
        F.try_divide(to_decimal(numerator), to_decimal(denominator)), scale
    )
    return F.coalesce(quotient.cast("double"), F.lit(0.0))


def ratio_at_least(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Test ``numerator / denominator >= threshold`` with integer arithmetic to avoid floating-point error."""
    return numerator * threshold.denominator >= denominator * threshold.numerator


def ratio_exceeds(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Test ``numerator / denominator > threshold`` with integer arithmetic to avoid floating-point error."""
    return numerator * threshold.denominator > denominator * threshold.numerator


def ceil_div(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative integers, rounding up."""
    return F.call_function("div", dividend + divisor - 1, divisor)


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, amount).otherwise(0))
