"""Exact arithmetic on monetary amounts. Overflow returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(38,2)"


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return amount_or_zero(F.sum(amount))


def sum_counts(count: Column | str) -> Column:
    """Sum the non-null integer counts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def margin_percent(profit: Column, revenue: Column) -> Column:
    """Return profit as a percentage of revenue, rounded half away from zero to six decimal places, then to two."""
    # Dividing a 38-digit decimal makes Spark limit the result's scale to six.
    scaled_profit = F.try_multiply(profit, F.lit(100)).try_cast(TOTAL_TYPE)
    return F.try_divide(scaled_profit, revenue).try_cast("decimal(10,2)")
